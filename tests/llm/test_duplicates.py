import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, document, no_documents, odd_documents, odd_rows, words
from vellum.llm import near_duplicates as nd
from vellum.llm.components import connected_components
from vellum.llm.line_dedup import drop_shared_lines, ranged_lines

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def shingle_set(text):
    found = [w for w in BLANK.split(ascii_lower(text or "")) if w]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def components_by_brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows if r[0] is not None}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def near_copies():
    """Groups of edited copies whose members are only partly similar to each other, and unrelated texts."""
    rng, rows = random.Random(5), odd_rows()
    for group in range(6):
        base = words(100 + group, 120).split()
        for k in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = f"edit{rng.random()}"
            rows.append(document(100 + 30 * group + k, " ".join(text).upper() if k % 7 == 0 else "\n".join(text)))
    return rows + [document(1000 + i, words(500 + i, 40)) for i in range(50)]


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "COMPARED_SETS", block)
    rows = near_copies()
    want = components_by_brute_force(rows)
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.doc_id == r.component_id)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in left.collect()) == [(False, 0)] * 2 + [(True, i) for i in (1, 2, 3, 4, 5, 7, 9, 10)]
    assert nd.drop_near_duplicates(no_documents(spark)).count() == 0


def test_only_similar_texts_with_the_same_id_remove_each_other(spark):
    copy = lambda seed, edit: words(seed, 100) + edit
    rows = [(1, copy(1, "")), (2, copy(1, " more")), (2, copy(2, "")), (3, copy(3, "")), (3, copy(4, "")), (3, copy(4, "")), (4, copy(5, "")), (4, copy(5, " more"))]
    left = nd.drop_near_duplicates(spark.createDataFrame([document(*row) for row in rows], SCHEMA)).collect()
    assert sorted((r.doc_id, r.text.removesuffix(" more")) for r in left) == sorted([rows[0], rows[2], rows[3], rows[4], rows[6]])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_shared_lines_match_a_plain_loop(spark):
    common, rare, short = (words(s, 12) for s in (1, 2, 3))
    rows = odd_rows()
    for i in range(20, 40):
        text = [words(1000 + i, 9), f"  {common.upper()}\t", short[:30], common, "É" + common if i % 2 else "é" + common]
        rows.append(document(i, "\n".join(text + [rare] * (i < 24) + [""])))
    rows += [rows[-1], rows[-1]]
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = lambda line: len(h := holders.get(key(line), ())) >= 5 and doc_id is not None and max(h) != doc_id
        left = [line for line in lines if not gone(line)]
        want.append((doc_id or 0, len(lines), len(lines) - len(left), "\n".join(left)))
    got = [(r.doc_id or 0, r.n_lines, r.n_dropped, r.kept_text) for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) > 50
    assert drop_shared_lines(no_documents(spark)).count() == 0


def test_texts_with_the_same_id_lose_their_own_lines(spark):
    shared, own = words(1, 12), [words(s, 12) for s in (2, 3)]
    rows = [document(1, f"{shared}\n{own[0]}"), document(1, f"{own[1]}\n{shared}")] + [document(i, shared) for i in range(2, 7)]
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).filter("doc_id = 1").collect()
    assert sorted((r.n_dropped, r.kept_text) for r in got) == sorted((1, text) for text in own)


def test_a_common_line_spreads_over_ranges(spark):
    """A third of all lines are the same one; its ranges follow each other and none holds much more than the others."""
    common = words(1, 12)
    docs = spark.range(20_000).selectExpr("id as doc_id", f"concat('{common}', '\n', sha2(cast(id as string), 256), '\n', sha2(concat('x', id), 256)) as text")
    # Spark joins small ranges otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        lines = ranged_lines(docs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    ranges = lines.groupBy("range").agg(F.count("*").alias("n"), F.count_if(F.col("hash") == F.xxhash64(F.lit(common))).alias("same")).collect()
    holding = sorted(r.range for r in ranges if r.same)
    assert sum(r.n for r in ranges) == 60_000 and sum(r.same for r in ranges) == 20_000
    assert len(holding) > 1 and holding == list(range(holding[0], holding[-1] + 1))
    assert max(r.n for r in ranges) < 2 * 60_000 / len(ranges)
