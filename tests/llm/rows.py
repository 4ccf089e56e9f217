"""Small document tables for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, shard string, copy string, node string"


def words(seed: int, n: int) -> str:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def document(doc_id, text, lang="en", source="web"):
    """A row whose further columns are named like those that the operations add."""
    return (doc_id, text, lang, source, None, "a", "b", "c", "d", "e")


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, a very long text, copies and repeated rows."""
    long = words(1, 30_000)
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\r\n\x0b\x0c "),
        document(4, "One two"),
        document(5, long),
        document(6, long.replace(long.split()[100], "changed", 1)),
        document(7, words(2, 60), None, None),
        document(8, words(2, 60), None, None),
        document(8, words(2, 60), None, None),
        document(None, words(2, 60)),
        document(None, None, None, None),
        document(9, "日本語 текст é x 123 #$%"),
        document(10, "12 34 56"),
    ]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
