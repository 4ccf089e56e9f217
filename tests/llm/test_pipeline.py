"""The whole corpus pipeline on small, odd and empty tables. All texts are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, document, no_documents, odd_rows, words

LABELS, ITEMS = "doc_id long, quality int, toxic int", "item_id long, text string"


def write_tables(docs, folder, labels=(), items=()):
    spark = docs.sparkSession
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), ITEMS).write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture()
def corpus(spark, scratch):
    """Clean documents, toxic ones, near copies and one that holds a benchmark item; some columns are named like added ones."""
    insult = lambda i: words(i, 30) + " you nitwitted sludgebrain oafish nitwitted grumblefoot sludgebrain " + words(i + 5000, 30)
    rows = [document(i, insult(i) if i % 5 == 0 else words(i, 80)) for i in range(300)]
    rows += [document(1000 + i, rows[i][1] + " end") for i in range(1, 30)] + [document(2000, words(7001, 40) + " " + words(9000, 30) + " " + words(7002, 40))]
    docs = spark.createDataFrame(rows + odd_rows()[:4], SCHEMA).withColumnRenamed("node", "slot")
    write_tables(docs, scratch, [(i, 1, int(i % 5 == 0)) for i in range(300)], [(1, words(9000, 30))])
    return docs


def test_stages_take_effect_and_keep_columns(spark, scratch, corpus):
    out = corpus_pipeline.run(spark, scratch)
    assert sorted(out.columns) == sorted([*(c for c in corpus.columns if c not in ("shard", "slot")), "document_shard", "document_slot", "shard", "slot"])
    rows = out.collect()
    found = {r.doc_id for r in rows}
    assert not [i for i in found if i is not None and 4 < i < 300 and i % 5 == 0] and not found & set(range(1000, 2001))
    # A mixture of one source draws every document once on average.
    assert 0.5 * 240 < len(found) <= 244 and len(rows) == pytest.approx(244, rel=0.25)
    assert all((r.copy, r.document_shard, r.document_slot) == ("d", "c", "e") for r in rows)
    assert max(Counter(r.shard for r in rows).values()) <= len(rows) // 16 + 1


def test_a_stopped_run_goes_on(spark, scratch, corpus, monkeypatch):
    done = []
    note = lambda name, stage: (name, lambda *args: done.append(name) or stage(*args))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [note(*s) for s in corpus_pipeline.STAGES])
    with monkeypatch.context() as stopped:
        stopped.setattr(corpus_pipeline, "drop_leaks", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    first = corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    assert done == ["toxicity", "near_duplicates", "decontamination", "decontamination", "mixing", "sharding"]
    assert corpus_pipeline.run(spark, scratch, f"{scratch}/run").count() == first.count() > 0 and len(done) == 6


def test_empty_tables(spark, scratch):
    write_tables(no_documents(spark), scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_odd_rows(spark, scratch):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    write_tables(docs, scratch)
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
