from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, document, no_documents, odd_documents, words
from vellum.llm import mixing
from vellum.llm.sharding import shard_evenly


@pytest.fixture(scope="module")
def docs(spark):
    """A source with two thirds of all rows, three small ones, and one without a name."""
    source = lambda i: "large" if i % 3 else [None, "a", "b", "c"][i % 4]
    return spark.createDataFrame([document(i, words(i, 20), "en", source(i)) for i in range(6000)], SCHEMA)


def test_shards_are_even_and_hold_the_same_mixture(docs):
    rows = shard_evenly(docs, 7, seed=3).select("doc_id", "source", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s in sizes for k in range(sizes[s])}
    for source in ("large", "a", "b", "c", None):
        counts = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(counts[k] - sum(counts.values()) / 7) <= 2 + 5 for k in range(7))


def test_rows_without_an_id_are_spread(spark):
    """Most have a text of their own, many have the same."""
    docs = spark.createDataFrame([document(None, f"text {i % 1500}") for i in range(3000)] + [document(i, "x") for i in range(10)], SCHEMA)
    rows = shard_evenly(docs, 4).select("doc_id", "text", "shard", "slot").collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [752, 752, 753, 753] and len({(r.shard, r.slot) for r in rows}) == 3010
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())


def test_sharding_odd_rows(spark):
    docs = odd_documents(spark)
    out = shard_evenly(docs, 4)
    assert set(out.columns) == set(docs.columns) | {"slot"}
    assert sorted(Counter(r.shard for r in out.collect()).values()) == [3, 3, 3, 4]
    assert shard_evenly(no_documents(spark), 4).count() == 0


@pytest.mark.parametrize("most_broadcast", [100, 0])
def test_mixture_reaches_its_weights(docs, monkeypatch, most_broadcast):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", most_broadcast)
    mixed = mixing.mix_sources(docs, mixing.tempered_rates(docs, 0.0), seed=1).select("doc_id", "source", "copy").collect()
    shares = Counter(r.source for r in mixed)
    assert len(mixed) == pytest.approx(6000, rel=0.05)
    assert all(shares[s] / len(mixed) == pytest.approx(0.2, abs=0.03) for s in ("large", "a", "b", "c", None))
    copies = Counter(r.doc_id for r in mixed)
    assert {(r.doc_id, r.copy) for r in mixed} == {(i, k + 1) for i, n in copies.items() for k in range(n)}
    order = [r.doc_id for r in mixed]
    assert sum(a < b for a, b in zip(order, order[1:])) == pytest.approx(len(order) / 2, rel=0.1)


def test_repetitions_follow_a_poisson_distribution(spark):
    from math import exp, factorial

    docs = spark.createDataFrame([document(i, "x") for i in range(20_000)], SCHEMA)
    rates = spark.createDataFrame([("=web", 2.5)], "source_name string, rate double")
    times = Counter(Counter(r.doc_id for r in mixing.mix_sources(docs, rates).select("doc_id").collect()).values())
    for k in range(1, 8):
        assert times[k] / 20_000 == pytest.approx(exp(-2.5) * 2.5**k / factorial(k), abs=0.012)
    large = spark.createDataFrame([("=web", 1000.0), ("=none", 0.0)], "source_name string, rate double")
    chances = {r.rate: r.chances for r in mixing.with_distribution(large).collect()}
    assert chances[1000.0][-1] == pytest.approx(1) and chances[1000.0][1000] == pytest.approx(0.508, abs=0.002) and chances[0.0] == [1.0]


def test_rows_without_an_id_reach_their_weight(spark):
    """One source has ids, one has none, and one has neither ids nor different texts."""
    rows = [document(i, words(i, 20), "en", "named") for i in range(2000)]
    rows += [document(None, words(5000 + i, 20), "en", "nameless") for i in range(2000)] + [document(None, words(1, 20), "en", "equal")] * 2000
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.tempered_rates(docs, 1.0)).select("source", "text", "copy").collect()
    shares = Counter(r.source for r in mixed)
    assert all(shares[s] == pytest.approx(2000, rel=0.1) for s in ("named", "nameless", "equal"))
    assert {r.copy for r in mixed if r.source == "equal"} >= {1, 2, 3}
    changes = sum(a.source != b.source for a, b in zip(mixed, mixed[1:]))
    assert changes == pytest.approx(len(mixed) * 2 / 3, rel=0.1)


def test_mixing_odd_rows(spark):
    docs = odd_documents(spark)
    out = mixing.mix_sources(docs, mixing.tempered_rates(docs, 1.0))
    assert out.columns == [c for c in docs.columns if c != "copy"] + ["copy"] and out.count() > 0
    empty = no_documents(spark)
    assert mixing.mix_sources(empty, mixing.tempered_rates(empty, 0.5)).count() == 0
