"""Rule-based quality filtering with thresholds that adapt to each language and source.

What is unusual differs between languages and sources, so fixed cut-offs drop good text of one and
keep junk of another. Here every (language, source) pair has quantile sketches of a few measures of
its documents: counts of values in places of fixed relative width, which add up to the same sketch in any order. Their quartiles are blended with those of the language, and a language's with those of
the whole corpus, by the number of documents: the fewer a group has, the less it decides itself. A
document fails when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.words import map_texts, shingles, split_words, word_hashes

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Neighbouring places of a quantile sketch differ by this factor, so a quantile is off by one percent at most.
RATIO = 1.02
#: The place of zero, below all others.
ZERO = -(2**31)
#: Documents of a group that weigh as much as all that is known from the larger group around it.
PRIOR_DOCUMENTS = 10
#: How many interquartile ranges a measure may lie outside the quartiles.
FENCE = 3.0
#: Measures of a document, and the least range that counts, so that uniform groups tolerate small differences.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.8),
    "symbol_share": ("try_divide(n_symbols, n_words)", 0.05),
    "duplicate_lines": ("try_divide(n_dup_lines, n_words)", 0.01),
    "repetition": ("try_divide(n_repeat_words, n_words)", 0.05),
}


MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(texts: pa.Array) -> list[np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, and words in runs of five that recur."""
    words = split_words(texts)
    documents, count = words.owners(), len(texts)
    total = lambda by_word: np.bincount(documents, by_word.to_numpy(zero_copy_only=False)[words.codes], count).astype(np.int64)
    return [
        np.diff(words.starts).astype(np.int64),
        total(pc.utf8_length(words.vocabulary)),
        total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        repeated_lines(texts),
        repeated_words(words),
    ]


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    encoded = lines.flatten().dictionary_encode()
    documents = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    worded = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    pairs = documents[worded] * max(1, len(encoded.dictionary)) + codes[worded]
    distinct = np.unique(pairs) // max(1, len(encoded.dictionary))
    return np.bincount(documents[worded], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(words) -> np.ndarray:
    """Per text, the words that lie in a run of five words found at least twice in the text."""
    lengths = np.diff(words.starts)
    runs, starts = shingles(words, word_hashes(words.vocabulary), WINDOW)
    documents = np.repeat(np.arange(len(lengths)), np.diff(starts))
    # Equal runs of different texts get different keys.
    keys = runs + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.codes) + 1, np.int64)
    if len(twice):
        found = np.flatnonzero(np.isin(keys, twice))
        first = found - starts[documents[found]] + words.starts[documents[found]]
        covered += np.bincount(first, minlength=len(covered))
        covered -= np.bincount(first + WINDOW, minlength=len(covered))
    return np.bincount(words.owners()[np.cumsum(covered)[:-1] > 0], minlength=len(lengths))


def sketch_place(value: Column) -> Column:
    """The place of a value in a sketch: places grow by a fixed ratio, and zero has one of its own."""
    return F.when(value > 0, F.ceil(F.log(value) / F.log(F.lit(RATIO)))).otherwise(F.lit(ZERO)).cast("int")


def sketch_value(place: Column) -> Column:
    """The value that stands for all of a place; none of them is further off than ``RATIO`` allows."""
    return F.when(place == ZERO, 0.0).otherwise(F.pow(F.lit(RATIO), place) * 2 / (1 + RATIO))


def group_quartiles(sketches: DataFrame, by: list[str], name: str) -> DataFrame:
    """The columns ``by`` with ``name``: the number of documents and the quartiles of every measure.

    Sketches of parts are merged by adding up the counts of equal places.
    """
    merged = sketches.groupBy(*by, "measure", "place").agg(F.sum("n").alias("n"))
    measure = Window.partitionBy(*by, "measure")
    below = F.sum("n").over(measure.orderBy("place")) / F.sum("n").over(measure)
    ranked = merged.withColumns({"below": below, "all": F.sum("n").over(measure)})
    quartile = lambda m, q: F.min(F.when((F.col("measure") == m) & (F.col("below") >= q), sketch_value(F.col("place"))))
    found = ranked.groupBy(*by).agg(F.max("all").alias("n"), *(F.array(quartile(m, 0.25), quartile(m, 0.75)).alias(m) for m in MEASURES))
    return found.select(*by, F.struct("n", *MEASURES).alias(name))


def thresholds(measured: DataFrame) -> DataFrame:
    """``lang, source`` with the ``lowest`` and ``highest`` value allowed for each measure."""
    values = F.array(*(F.struct(F.lit(name).alias("measure"), sketch_place(F.expr(value)).alias("place")) for name, (value, _) in MEASURES.items()))
    places = measured.filter("n_words > 0").select("lang", "source", F.explode(values).alias("_")).select("lang", "source", "_.*")
    sketches = stored(places.groupBy("lang", "source", "measure", "place").agg(F.count("*").alias("n")))
    languages = group_quartiles(sketches, ["lang"], "language").withColumnRenamed("lang", "of_lang")
    joined = group_quartiles(sketches, ["lang", "source"], "pair").join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    return joined.crossJoin(group_quartiles(sketches, [], "overall")).select("lang", "source", *[  # the last is one row
        bound.alias(f"{name}_{side}") for name, (_, least) in MEASURES.items() for side, bound in fences(name, least).items()
    ])


def fences(name: str, least: float) -> dict[str, Column]:
    """The lowest and highest allowed value of a measure, from the blended quartiles of its group."""
    quartiles = lambda group: [F.col(f"{group}.{name}")[k] for k in (0, 1)]
    weight = lambda group: F.col(f"{group}.n") / (F.col(f"{group}.n") + PRIOR_DOCUMENTS)
    blend = lambda group, around: [weight(group) * own + (1 - weight(group)) * other for own, other in zip(quartiles(group), around)]
    lower, upper = blend("pair", blend("language", quartiles("overall")))
    # Where a group differs from the one around it, a blend of both is as wide as they are apart.
    apart = [weight("pair") * F.abs(own - blended) for own, blended in zip(quartiles("pair"), (lower, upper))]
    slack = FENCE * F.greatest(upper - lower, F.lit(least), *apart)
    return {"lowest": lower - slack, "highest": upper + slack}


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures' counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document fails outright with fewer than ten words or with over a fifth of them in repeated runs.
    The others are kept if every measure lies within the thresholds of their language and source. A null
    text has no words; null languages and sources form groups of their own.
    """
    measured = stored(map_texts(docs, ["doc_id", "lang", "source"], measure, MEASURED))
    limits = thresholds(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = F.lit(True)
    for name, (value, _) in MEASURES.items():
        usual &= F.expr(value).between(F.col(f"{name}_lowest"), F.col(f"{name}_highest"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
