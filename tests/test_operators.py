"""Operators on small hand-built tables with hand-worked answers, odd rows included."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.operators import categorical as C
from vellum.operators import charts, prep, series
from vellum.operators.profile import column_profile, correlation_matrix, describe_categorical, skew_report
from vellum.plans import price_features
from vellum.sources.price_store import mean_half_up
from vellum.sources.snapshots import key_from_path
from tests.conftest import data_root


def d(day, month=1, year=2024):
    return dt.date(year, month, day)


def series_df(spark, prices, key="k", start=d(1), volumes=None):
    rows = []
    for i, p in enumerate(prices):
        v = volumes[i] if volumes else None
        rows.append((key, start + dt.timedelta(days=i), None if p is None else float(p), None if v is None else float(v)))
    return spark.createDataFrame(rows, "k string, t date, p double, v double")


def by_time(df, *cols):
    return [tuple(r) for r in df.orderBy("t").select(*cols).collect()]


def test_returns_fill_gaps_forward(spark):
    df = series.returns(series_df(spark, [1, None, 2]), "k", "t", "p", out="r")
    assert [r[0] for r in by_time(df, "r")] == [None, 0.0, 1.0]


def test_returns_zero_previous_price_is_null(spark):
    df = series.returns(series_df(spark, [0, 5]), "k", "t", "p", out="r")
    assert [r[0] for r in by_time(df, "r")] == [None, None]


def test_fill_series_example(spark):
    df = series_df(spark, [None, 5, None], volumes=[None, None, 3])
    out = by_time(series.fill_series(df, "k", "t", forward="p", both="v"), "p", "v")
    assert out == [(5.0, 3.0), (5.0, 3.0)]


def test_variance_and_slope_need_full_frame(spark):
    df = series_df(spark, range(1, 9))
    out = series.trend_slope(series.rolling_variance(df, "k", "t", "p", 8, out="var"), "k", "t", "p", 8, out="slope")
    rows = by_time(out, "var", "slope")
    assert rows[:7] == [(None, None)] * 7
    assert rows[7][0] == pytest.approx(6.0) and rows[7][1] == pytest.approx(1.0)


def test_rolling_stats_null_inside_frame(spark):
    df = series_df(spark, [1, 2, None, 4, 5, 6, 7, 8, 9, 10])
    out = by_time(series.rolling_stats(df, "k", "t", "p", (3,)), "ma_3")
    assert [r[0] for r in out] == [None, None, None, None, None, 5.0, 6.0, 7.0, 8.0, 9.0]


def test_volume_ratio_null_on_zero_mean(spark):
    df = series_df(spark, [1] * 7, volumes=[0] * 7)
    out = by_time(series.volume_features(df, "k", "t", "v", 7), "v_ma_7", "v_ratio")
    assert out[-1] == (0.0, None)


def test_risk_single_month_cumulative_and_daily(spark):
    df = series.returns(series_df(spark, [100, 70, 45]), "k", "t", "p", out="r").withColumn("m", F.trunc("t", "month"))
    cum = series.risk_by_period(df, "k", "t", "r", "m", 0.5, 0.2, cumulative=True).first()
    daily = series.risk_by_period(df, "k", "t", "r", "m", 0.5, 0.2, cumulative=False).first()
    assert cum["risk_category"] == "High Risk" and cum["days"] == 3
    assert daily["risk_category"] == "Medium Risk"


def test_risk_pair_across_month_end_is_low(spark):
    df = series_df(spark, [100, 70, 45], start=d(30))
    r = series.returns(df, "k", "t", "p", out="r").withColumn("m", F.trunc("t", "month"))
    labels = {row["m"]: row["risk_category"] for row in series.risk_by_period(r, "k", "t", "r", "m").collect()}
    assert labels == {d(1): "Low Risk", d(1, 2): "Low Risk"}


def test_drop_recovery_counts_streak_bottom_once(spark):
    df = series_df(spark, [10, 9, 8, 7, 6, 9])
    out = series.drop_recovery(df, "k", "t", "p").collect()
    assert [(r["drop_events"], r["avg_rebound_pct"]) for r in out] == [(1, 50.0)]


def test_drop_recovery_needs_strict_falls(spark):
    df = series_df(spark, [10, 9, 9, 8, 10])
    assert series.drop_recovery(df, "k", "t", "p").count() == 0


def test_drop_recovery_skips_null_prices(spark):
    df = series_df(spark, [10, None, 9, 8, 7, None, 8])
    out = series.drop_recovery(df, "k", "t", "p").collect()
    assert out[0]["drop_events"] == 1


def test_floored_running_total(spark):
    rows = [("u", i, float(x), r) for i, (x, r) in enumerate([(-1, False), (3, False), (-1, False), (5, True), (2, False)])]
    df = spark.createDataFrame(rows, "k string, t int, delta double, reset boolean")
    out = series.floored_running_total(df, "k", "t", "delta", F.col("reset"))
    assert [r[0] for r in out.orderBy("t").select("balance").collect()] == [0.0, 3.0, 2.0, 0.0, 2.0]


@pytest.mark.parametrize("chunk_size", [None, 1, 7, 40])
def test_floored_running_total_matches_loop(spark, chunk_size):
    rng = np.random.default_rng(7)
    rows = []
    for key in ("u", "v"):
        deltas = rng.integers(-5, 6, size=200).astype(float)
        resets = rng.random(200) < 0.05
        # Row 17 of each key has a missing delta, which counts as 0.
        rows += [(key, i, None if i == 17 else float(x), bool(r)) for i, (x, r) in enumerate(zip(deltas, resets))]
    want = {}
    for key in ("u", "v"):
        x = 0.0
        for k, i, d_, r in [row for row in rows if row[0] == key]:
            x = 0.0 if r else max(0.0, x + (d_ or 0.0))
            want[(k, i)] = x
    df = spark.createDataFrame(rows, "k string, t int, delta double, reset boolean")
    chunk = None if chunk_size is None else F.floor(F.col("t") / chunk_size)
    out = series.floored_running_total(df, "k", "t", "delta", F.col("reset"), chunk=chunk)
    got = {(r["k"], r["t"]): r["balance"] for r in out.collect()}
    assert got.keys() == want.keys()
    assert [got[k] for k in sorted(got)] == pytest.approx([want[k] for k in sorted(want)])


def test_bin_intervals_open_below(spark):
    df = spark.createDataFrame([(1970.0,), (1979.0,), (1980.0,), (2020.0,), (None,)], "y double")
    bins = [(1970, 1979, "1970s"), (1979, 1989, "1980s"), (1989, 1999, "1990s"), (1999, 2009, "2000s"), (2009, 2019, "2010s")]
    out = [r[0] for r in df.select(C.bin_intervals(F.col("y"), bins)).collect()]
    assert out == [None, "1970s", "1980s", None, None]


def test_one_hot_unseen_level_gives_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("c",), (None,)], "c string")
    out = prep.one_hot(test, {"c": ["a", "b"]}).collect()
    assert [(r["c_a"], r["c_b"]) for r in out] == [(0, 0), (0, 0)]
    vectors, sizes = prep.one_hot_vectors(test, train, ["c"])
    assert sizes == {"c": 2} and [list(r["c_vector"].toArray()) for r in vectors.collect()] == [[0, 0], [0, 0]]


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_vectors_of_many_levels(spark, drop_first):
    rows = spark.range(20_000).select(F.format_string("%05d", "id").alias("c"), "id", F.lit(None).cast("string").alias("none"))
    out, sizes = prep.one_hot_vectors(rows, rows, ["c", "none"], drop_first)
    assert sizes == {"c": 20_000 - drop_first} and "none_vector" not in out.columns
    places = {r["id"]: list(r["c_vector"].indices) for r in out.select("id", "c_vector").collect()}
    assert places == {i: [i - drop_first] if i >= drop_first else [] for i in range(20_000)}


def test_standard_scaling_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    out = [r[0] for r in prep.apply_standard(df, prep.fit_standard(df, ["x"])).orderBy("x").collect()]
    assert out == pytest.approx([-1.2247449, 0.0, 1.2247449], rel=1e-6)


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r[0] for r in prep.apply_minmax(df, prep.fit_minmax(df, ["x"])).collect()] == [0.0, 0.0]


def test_log_transform_skips_negative_columns(spark):
    df = spark.createDataFrame([(-1.0, 4.0), (4.0, 0.0)], "a double, b double")
    out = prep.log1p_columns(df, ["a", "b", "missing"])
    assert "a_log" not in out.columns and "b_log" in out.columns


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (None,)], "x double")
    out = {r["bin"]: r["count"] for r in charts.histogram(df, "x", 10).collect()}
    assert out[1] == 1 and out[10] == 2 and sum(out.values()) == 3 and len(out) == 10


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = charts.histogram(df, "x", 10).orderBy("bin").collect()
    assert rows[0]["count"] == 2 and all(r["lower"] == 3.0 and r["upper"] == 3.0 for r in rows)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 300), [500, 600]]).astype(float)
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("g", None)], "g string, v double")
    r = charts.box_stats(df, ["g"], "v").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["lower_whisker"] == vals[vals >= lf].min() and r["upper_whisker"] == vals[vals <= uf].max()
    assert r["outliers"] == int(((vals < lf) | (vals > uf)).sum()) and r["n"] == len(vals)


def test_exact_quantiles_match_numpy_per_group(spark):
    rng = np.random.default_rng(11)
    rows = [(str(g), float(x)) for g in range(3) for x in rng.normal(size=101 + g)]
    out = {r["g"]: r for r in charts.exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", {"q": 0.3}).collect()}
    for g in range(3):
        xs = [x for k, x in rows if k == str(g)]
        assert out[str(g)]["q"] == pytest.approx(np.percentile(xs, 30))


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    out = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])
    assert out[("a", "c")] is None and out[("a", "a")] == pytest.approx(1.0)


def test_skew_report_population_skewness(spark):
    xs = [1.0, 2.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(x, 1.0) for x in xs], "x double, c double")
    out = {r["column_name"]: r for r in skew_report(df, ["x", "c"]).collect()}
    m = np.mean(xs)
    want = np.mean([(x - m) ** 3 for x in xs]) / np.mean([(x - m) ** 2 for x in xs]) ** 1.5
    assert out["x"]["skewness"] == pytest.approx(want) and out["x"]["needs_log"]
    assert out["c"]["skewness"] is None and out["c"]["needs_log"] is False


def test_describe_categorical_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    r = describe_categorical(df, ["s"]).first()
    assert (r["count"], r["distinct_levels"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_column_profile_counts_sentinels(spark):
    df = spark.createDataFrame([("?", 1), ("x", None), (None, 3)], "s string, n bigint")
    out = {r[0]: (r[1], r[2], r[3]) for r in column_profile(df, {"s": ["?"]}).collect()}
    assert out == {"s": ("string", 1, 2), "n": ("bigint", 2, 1)}


def test_hash_split_exact_and_stable(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "rid")
    a = prep.hash_split(df, "rid", 0.33, seed=5)
    b = prep.hash_split(df.repartition(7), "rid", 0.33, seed=5)
    ta = {r[0] for r in a.filter("split = 'test'").select("rid").collect()}
    tb = {r[0] for r in b.filter("split = 'test'").select("rid").collect()}
    assert len(ta) == math.ceil(1001 * 0.33) and ta == tb


def test_time_periods_match_positions(spark):
    rows = [(f"c{i:02}", None if day == 0 else d(day)) for day in range(6) for i in range(7 * day % 5 + 1)]
    place = {key: i for i, key in enumerate(sorted(rows, key=lambda r: (r[1] is not None, r[1] or d(1), r[0])))}
    df = spark.createDataFrame(rows, "k string, t date").repartition(5)
    for starts in ([], [0], [3, 4, 5], [2, 11, len(rows) - 1, len(rows)]):
        got = prep.time_periods(df, "t", ["k"], starts).collect()
        assert {(r.k, r.t): r.period for r in got} == {key: sum(i >= s for s in starts) for key, i in place.items()}


def test_temporal_split_cut_in_double_precision(spark):
    rows = [(f"c{i % 3}", d(1) + dt.timedelta(days=i // 3)) for i in range(90)]
    out = prep.temporal_split(spark.createDataFrame(rows, "k string, t date"), "t", ["k"], 0.3)
    train = out.filter("split = 'train'").orderBy("t", "k").collect()
    assert len(train) == int(90 * (1 - 0.3)) == 62
    last = max((r["t"], r["k"]) for r in train)
    first_test = min((r["t"], r["k"]) for r in out.filter("split = 'test'").collect())
    assert last < first_test


def test_mean_half_up_exact(spark):
    df = spark.createDataFrame([("0.00000001",), ("0.00000002",)], "p string").select(F.col("p").cast("decimal(20,8)").alias("p"))
    assert str(df.agg(mean_half_up(F.sum("p"), F.count("p"))).first()[0]) in ("2E-8", "2.0E-8", "0.00000002")


def test_level_dictionary_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("a",)], "s string")
    out = {r["level"]: r["code"] for r in C.level_dictionary(df, ["s"]).collect()}
    assert out == {"B": 0, "a": 1, "b": 2}


def test_order_levels_removed_become_null(spark):
    df = spark.createDataFrame([("TOO MUCH",), ("DK",), ("IAP",)], "v string")
    kept, rank = C.order_levels(F.col("v"), ["TOO LITTLE", "ABOUT RIGHT", "TOO MUCH"])
    out = df.select(kept.alias("v"), rank.alias("r")).collect()
    assert [(r[0], r[1]) for r in out] == [("TOO MUCH", 3), (None, None), (None, None)]


def test_lowess_without_robustness_matches_direct_fit(spark):
    xs = np.arange(20, dtype=float)
    ys = 2 * xs + np.sin(xs)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "x double, y double")
    out = {r["x"]: r["fitted"] for r in charts.lowess(df, "x", "y", frac=0.5, iters=0).collect()}
    k = math.ceil(0.5 * len(xs))
    for x0 in (0.0, 7.0, 19.0):
        dist = np.abs(xs - x0)
        h = np.sort(dist)[k - 1]
        w = np.where(dist / h < 1, (1 - (dist / h) ** 3) ** 3, 0.0)
        A = np.vstack([np.ones_like(xs), xs - x0]).T * np.sqrt(w)[:, None]
        beta = np.linalg.lstsq(A, ys * np.sqrt(w), rcond=None)[0]
        assert out[x0] == pytest.approx(beta[0], rel=1e-6)


def test_lowess_of_many_distinct_values(spark):
    """More values than are fitted: the trend between fits is interpolated, and no two values are paired."""
    n = 100_000
    rows = spark.range(n).select(F.sqrt("id").alias("x"), (F.sin(F.sqrt("id") / 60) * 10 + F.pmod(F.xxhash64("id"), F.lit(3)) - 1).alias("y"))
    got = {r["x"]: r["fitted"] for r in charts.lowess(rows, "x", "y", frac=0.2, iters=0).collect()}
    assert len(got) == n
    data = np.array([(r["x"], r["y"]) for r in rows.collect()])
    for x0 in data[[0, 7, 5_000, 50_001, 99_999], 0]:
        dist = np.abs(data[:, 0] - x0)
        h = np.sort(dist)[math.ceil(0.2 * n) - 1]
        w = np.sqrt(np.where(dist < h, (1 - (dist / h) ** 3) ** 3, 0.0))
        line = np.linalg.lstsq(np.vstack([np.ones(n), data[:, 0] - x0]).T * w[:, None], data[:, 1] * w, rcond=None)[0]
        assert got[x0] == pytest.approx(line[0], abs=0.07)  # what the curve bends by within the widest cell


def test_rolling_corr_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = 1000 + rng.normal(size=40)
    y = x + rng.normal(size=40)
    y[20:28] = 5.0
    df = series.rolling_corr(series_df(spark, x, volumes=list(y)), "k", "t", "p", "v", 7)
    for i, (got,) in enumerate(by_time(df, "corr")):
        a, b = x[max(0, i - 6) : i + 1], y[max(0, i - 6) : i + 1]
        if len(a) < 7 or b.min() == b.max():
            assert got is None
        else:
            assert got == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
    itself = by_time(series.rolling_corr(series_df(spark, x), "k", "t", "p", "p", 7), "corr")
    assert itself == [(None,)] * 6 + [(1.0,)] * 34


def test_market_features_do_not_take_the_last_rows_again_for_every_row(spark):
    market = price_features.market_context_features(spark, os.path.join(data_root(), "sf0.001"))
    plan = market._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, unboundedpreceding" in plan and "specifiedwindowframe(RowFrame, -29, currentrow" not in plan


def test_names_of_landed_files(spark):
    names = {
        "a/b_c_05-01-2024.json": ("b_c", d(5)), "x_05-01-2024": ("x", d(5)), "05-01-2024.json": (None, None), "a/_05-01-2024.json": (None, d(5)),
        "x_2024-01-05.json": ("x", None), "x.json_05-01-2024.json": ("x.json", d(5)), "x\ny_05-01-2024.json": (None, d(5)), "": (None, None), None: (None, None),
    }
    rows = spark.createDataFrame([(name,) for name in names], "path string")
    assert [tuple(r) for r in rows.select(*key_from_path(F.col("path"))).collect()] == list(names.values())


def test_no_python_udfs_in_feature_plans(spark):
    df = series_df(spark, range(1, 40), volumes=list(range(1, 40)))
    out = series.rolling_stats(series.volume_features(series.returns(df, "k", "t", "p"), "k", "t", "v"), "k", "t", "p")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_ordered_rank_is_exact_within_groups(spark):
    from vellum.operators.prep import ordered_rank

    rows = [("big" if i % 10 else "small", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, rid long")
    out = ordered_rank(df, ["g"], "rid", seed=3, bits=4).collect()
    for g in ("big", "small"):
        ranks = sorted(r["rank"] for r in out if r["g"] == g)
        assert ranks == list(range(len(ranks)))


def test_app_sample_is_stable_distinct_and_exact(spark):
    import os

    from tests.conftest import data_root
    from vellum.plans import apps

    data_dir = os.path.join(data_root(), "odd")
    a = [tuple(r) for r in apps.app_sample(spark, data_dir).collect()]
    b = [tuple(r) for r in apps.app_sample(spark, data_dir).collect()]
    assert len(a) == 5 and len(set(a)) == 5 and sorted(a, key=str) == sorted(b, key=str)


def test_risk_label_matches_period_aggregate(spark):
    prices = [100, 70, 45, 50, 52, 20, 21, 22, 23, 24]
    df = series.returns(series_df(spark, prices, start=d(25)), "k", "t", "p", out="r").withColumn("m", F.trunc("t", "month"))
    per_period = {r["m"]: r["risk_category"] for r in series.risk_by_period(df, "k", "t", "r", "m").collect()}
    per_row = series.risk_label(df, "k", "t", "r", "m").collect()
    assert all(row["risk_category"] == per_period[row["m"]] for row in per_row)


def test_label_encode_sorted_with_missing_level(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "c string")
    out = [(r["c"], r["c_encoded"]) for r in C.label_encode(df, ["c"]).collect()]
    # Sorted levels: a, b, nan. Rows of a join come in any order.
    assert sorted(out, key=str) == [("a", 0), ("b", 1), ("b", 1), (None, 2)]


def test_label_encode_takes_any_number_of_levels(spark):
    df = spark.range(20_000).select(F.concat(F.lit("é"), F.reverse(F.col("id").cast("string")), F.lit("\n")).alias("c"))
    levels = sorted({r["c"] for r in df.collect()}, key=str.encode)
    out = {r["c"]: r["c_encoded"] for r in C.label_encode(df, ["c"]).collect()}
    assert out == {level: k for k, level in enumerate(levels)}


def test_robust_lowess_matches_numpy_reference(spark):
    rng = np.random.default_rng(5)
    xs = np.arange(21, dtype=float)
    ys = 0.5 * xs + rng.normal(scale=0.5, size=21)
    ys[[4, 13]] += 15.0  # two outliers the robustness steps should discount
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    got = {r["x"]: r["fitted"] for r in charts.lowess(df, "x", "y", frac=0.5, iters=2).collect()}

    def fit(weights):
        k = math.ceil(0.5 * len(xs))
        out = []
        for x0 in xs:
            dist = np.abs(xs - x0)
            h = np.sort(dist)[k - 1]
            w = np.where(dist / h < 1, (1 - (dist / h) ** 3) ** 3, 0.0) * weights
            A = np.vstack([np.ones_like(xs), xs - x0]).T * np.sqrt(w)[:, None]
            out.append(np.linalg.lstsq(A, ys * np.sqrt(w), rcond=None)[0][0])
        return np.array(out)

    fitted = fit(np.ones_like(xs))
    for _ in range(2):
        r = np.abs(ys - fitted)
        s = np.sort(r)[math.ceil(0.5 * len(r)) - 1]  # the sketch's median: smallest value with half at or below
        u = r / (6 * s)
        fitted = fit(np.where(np.abs(u) < 1, (1 - u**2) ** 2, 0.0))
    assert [got[x] for x in xs] == pytest.approx(list(fitted), rel=1e-6, abs=1e-9)
