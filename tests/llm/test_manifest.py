"""The dataset manifest against trees that are built level by level."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents
from vellum.llm.jobs import document_manifest
from vellum.llm.manifest import build_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def way_up(levels, index):
    for level in levels[:-1]:
        first = index // 8 * 8
        yield level[first:index], level[index + 1 : first + 8]
        index //= 8


def plain_manifest(rows):
    """What ``document_manifest`` should return, as sorted tuples."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
    trees = [tree([leaf(r, r["text"]) for r in groups[name]]) for name in names]
    top = tree([t[-1][0] for t in trees])
    out = []
    for n, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            path = [*way_up(trees[n], i), *way_up(top, n)]
            text = row["text"]
            if text is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for before, after in path:
                folded = digest(*before, folded, *after)
            siblings = digest(*(node for before, after in path for node in before + after))
            out.append((row["doc_id"], leaf(row, row["text"]), trees[n][-1][0], top[-1][0], siblings, folded, folded == top[-1][0]))
    return sorted(out, key=repr)


def check(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, document_manifest(spark, scratch).collect()), key=repr)
    assert got == plain_manifest([r.asDict() for r in docs.collect()])
    return got


def test_trees_of_all_shapes(spark, scratch):
    """One language for each size at which a level, a block or a tier begins, and one above them all."""
    sizes = [1, 2, 7, 8, 9, 64, 65, 511, 512, 513, 4097]
    rows = [(1000 * k + i, f"Text {i % 5} É", f"l{k}" if k else None, "web", i) for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    got = check(spark, docs, scratch)
    assert len({r[-1] for r in got}) == 2


def test_odd_rows(spark, scratch):
    check(spark, odd_documents(spark), scratch)


def test_one_document_and_none(spark, scratch):
    one = odd_documents(spark).filter("doc_id = 4")
    (row,) = check(spark, one, scratch)
    assert row[1] == row[2] == row[3] and row[4] == digest()
    manifest = build_manifest(no_documents(spark), COLUMNS, "lang", "doc_id", [F.col("doc_id")])
    assert manifest.root is None and manifest.proofs().count() == 0 and manifest.logs().count() == 0


def test_logs_hold_nodes_in_the_order_of_completion(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    (group, _) = build_manifest(docs, ["doc_id"], "lang", "doc_id", [F.col("doc_id")]).logs().orderBy("level", ascending=False).collect()
    leaves = [digest(f"{len(str(i))}:{i}") for i in range(20)]
    _, (a, b, c), (root,) = tree(leaves)
    assert group.log == [*leaves[:8], a, *leaves[8:16], b, *leaves[16:], c, root]


@pytest.mark.parametrize("change", ["text", "lost", "added"])
def test_any_change_gives_another_root(spark, change):
    docs = odd_documents(spark)
    changed = {
        "text": docs.withColumn("text", F.when(F.col("doc_id") == 4, "One Two").otherwise(F.col("text"))),
        "lost": docs.filter("doc_id is null or doc_id <> 3"),
        "added": docs.union(docs.filter("doc_id = 3")),
    }[change]
    root = lambda df: build_manifest(df, COLUMNS, "lang", "doc_id", [F.col("doc_id")]).root
    assert root(docs) == root(docs.repartition(3)) != root(changed)
