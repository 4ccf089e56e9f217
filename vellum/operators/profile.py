"""Profiling and summary statistics. Each is one or two aggregates, with Spark's
partial (map-side) and final phases; results are small and in long form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame, missing_tokens: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Type, present count and missing count per column, in one aggregate.

    ``missing_tokens`` maps string columns to placeholder values that count as
    missing as well as NULL (e.g. ``{'c0': ['?']}``).
    """
    missing_tokens = missing_tokens or {}
    aggs = []
    names = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        present = c.isNotNull()
        tokens = missing_tokens.get(field.name)
        if tokens:
            present = present & ~c.isin(*tokens)
        aggs.append(F.count_if(present).alias(f"{field.name}__present"))
        names.append((field.name, field.dataType.simpleString()))
    total = F.count(F.lit(1)).alias("__rows")
    wide = df.agg(total, *aggs)
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"`{n}__present`").alias("non_null"))
        for n, t in names
    ]
    return wide.select(F.col("__rows"), F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "r.data_type", "r.non_null", (F.col("__rows") - F.col("r.non_null")).alias("missing")
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics at ``p * (n - 1)``,
    computed exactly from per-value counts (see ``charts.quantiles_from_counts``)
    so no task buffers a whole column. The columns are unpivoted first so one
    grouped aggregate serves them all.
    """
    from vellum.operators.charts import quantiles_from_counts, value_counts_by

    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = quantiles_from_counts(value_counts_by(long, ["column_name"], "v"), ["column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(q.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct levels, most frequent level (ties: smallest) and its frequency."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    per_level = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").count()
    # Most frequent level: largest count, then smallest value.
    best = F.min_by(F.struct("v", "count"), F.struct((-F.col("count")).alias("nc"), F.col("v")))
    summary = per_level.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count(F.lit(1)).alias("distinct_levels"),
        best.alias("_top"),
    )
    base = F.array(*[F.lit(c) for c in cols])
    names = df.sparkSession.range(1).select(F.explode(base).alias("column_name"))
    return names.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("distinct_levels"), F.lit(0)).cast("long").alias("distinct_levels"),
        F.col("_top.v").alias("top"),
        F.col("_top.count").alias("freq"),
    )


def value_counts(df: DataFrame, col: str, normalize: bool = False, dropna: bool = True) -> DataFrame:
    """Frequencies of ``col`` (shares when ``normalize``), largest first."""
    base = df.filter(F.col(col).isNotNull()) if dropna else df
    counts = base.groupBy(col).count()
    if normalize:
        # Over the small aggregated result only, so one partition is fine here.
        total = F.sum("count").over(Window.partitionBy())
        counts = counts.withColumn("share", F.col("count") / total)
    return counts.orderBy(F.col("count").desc(), F.col(col))


def group_shares(df: DataFrame, by: Sequence[str], col: str, count_name: str = "count") -> DataFrame:
    """Count per ``(by, col)`` and its share within ``by``; NULL ``col`` left out."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("share", F.col(count_name) / F.sum(count_name).over(Window.partitionBy(*by)))


def skew_report(df: DataFrame, cols: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Population skewness per column, its absolute value and a flag above ``threshold``.

    NULL skewness for a constant column.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    stats = long.groupBy("column_name").agg(F.skewness("v").alias("skewness"), F.stddev_pop("v").alias("_sd"))
    sk = F.when(F.col("_sd") > 0, F.col("skewness"))
    return stats.select(
        "column_name",
        sk.alias("skewness"),
        F.abs(sk).alias("abs_skewness"),
        F.coalesce(F.abs(sk) > threshold, F.lit(False)).alias("needs_log"),
    ).orderBy(F.col("abs_skewness").desc_nulls_last())


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in long form.

    One aggregate of ``regr_sxy / sqrt(regr_sxx * regr_syy)`` per pair; NULL when
    fewer than 2 complete rows or a column is constant over them.
    """
    aggs = []
    pairs = []
    for a in cols:
        for b in cols:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            name = f"{a}__{b}"
            n = F.regr_count(y, x)
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            aggs.append(F.when((n >= 2) & (F.regr_sxx(y, x) > 0) & (F.regr_syy(y, x) > 0), r).alias(name))
            pairs.append((a, b, name))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(n).alias("correlation")) for a, b, n in pairs]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def constraint_violations(
    df: DataFrame,
    unique: Mapping[str, Sequence[str]] | None = None,
    not_null: Mapping[str, Sequence[str]] | None = None,
    checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row ``(rule, violations)`` per rule.

    unique: rows beyond the first per key; not_null: rows with a NULL in any
    listed column; checks: rows where the condition is true.
    """
    parts = []
    spark = df.sparkSession
    for rule, keys in (unique or {}).items():
        extra = df.groupBy(*keys).count().agg(F.sum(F.col("count") - 1).alias("v"))
        parts.append(extra.select(F.lit(rule).alias("rule"), F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    single = {}
    for rule, cols in (not_null or {}).items():
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        single[rule] = cond
    for rule, cond in (checks or {}).items():
        single[rule] = F.coalesce(cond, F.lit(False))
    if single:
        wide = df.agg(*[F.count_if(c).alias(r) for r, c in single.items()])
        parts.append(wide.unpivot([], list(single), "rule", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "rule string, violations long")


def approx_quartiles(df: DataFrame, by: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median and q3 per group with an exact count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy`` of n), so memory does not grow with the group.
    """
    v = F.col(col).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(by)
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "n")
    )
