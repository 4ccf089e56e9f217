"""Relational operators on small hand-built tables, with repeated keys and NULLs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vellum.operators import relational as R


def test_group_extreme_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w"), (None, 0, "n")], "g string, v int, name string")
    out = sorted((r["g"], r["name"]) for r in R.rows_at_group_extreme(df, ["g"], "v").collect())
    # A NULL group key forms no group, as in a pandas groupby.
    assert out == [("a", "x"), ("a", "y"), ("b", "w")]


def test_filter_groups_returns_every_row_of_big_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "g string, v int")
    assert sorted(tuple(r) for r in R.filter_groups(df, ["g"], 2).collect()) == [("a", 1), ("a", 1)]


def test_latest_per_key_keeps_null_on_newest_row(spark):
    df = spark.createDataFrame([("k", 1, 10.0), ("k", 2, None)], "k string, t int, v double")
    r = R.latest_per_key(df, ["k"], "t", ["v"]).first()
    assert r["latest_t"] == 2 and r["v"] is None


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("f", "b", 3), ("f", "a", 3), ("f", "c", 1), ("g", "z", 1)], "f string, u string, n int")
    out = R.top_k_per_group(df, ["f"], [F.col("n").desc(), F.col("u")], 2).collect()
    assert sorted((r["f"], r["rank"], r["u"]) for r in out) == [("f", 1, "a"), ("f", 2, "b"), ("g", 1, "z")]


def test_join_with_indicator(spark):
    left = spark.createDataFrame([("a", 1)], "k string, x int")
    right = spark.createDataFrame([("a",), ("b",)], "k string")
    out = {r["k"]: r["_merge"] for r in R.join_with_indicator(left, right, ["k"], "right").collect()}
    assert out == {"a": "both", "b": "right_only"}


def test_unmatched_with_counts(spark):
    dim = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "k string, g string")
    facts = spark.createDataFrame([("a",), ("a",)], "k string")
    out = {r["g"]: r["count"] for r in R.unmatched(dim, facts, ["k"], ["g"]).collect()}
    assert out == {"x": 1, "y": 1}


def test_dedupe_by_key_keeps_first_by_order(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), ("m", 5, "only")], "k string, t int, v string")
    out = {r["k"]: r["v"] for r in R.dedupe_by_key(df, ["k"], [F.col("t")]).collect()}
    assert out == {"k": "early", "m": "only"}


def test_rows_are_numbered_across_ranges(spark):
    """Values that all begin alike, copies and nulls, in many ranges."""
    names = [f"https://example.org/{i * 7919 % 5000:05d}" for i in range(5000)]
    rows = [("big", n) for n in names] + [("big", names[0])] * 300 + [(None, n) for n in names[:50]] + [("small", None), ("small", "a")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = R.numbered(spark.createDataFrame(rows, "g string, name string"), ["g"], ["name"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for group in ("big", None, "small"):
        members = sorted((name is not None, name or "") for g, name in rows if g == group)
        found = sorted((r["index"], r["size"], r.name is not None, r.name or "") for r in got if r.g == group)
        assert found == [(i, len(members), *member) for i, member in enumerate(members)]
