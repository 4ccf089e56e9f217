"""Relational patterns over DataFrames: group extremes, group-size filters, latest
values per key, top-k per group, joins with an indicator, unmatched rows, and
de-duplication by key.

Each is written so that no group is gathered into one task: group statistics are
small aggregates joined back (semi joins), and rankings run over aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import checkpoint_root


def rows_at_group_extreme(df: DataFrame, by: Sequence[str], col: str, how: str = "min") -> DataFrame:
    """Whole rows holding each group's minimum (or maximum) of ``col``, ties kept."""
    agg = F.min(col) if how == "min" else F.max(col)
    extreme = df.groupBy(*by).agg(agg.alias(col))
    return df.join(extreme, [*by, col], "left_semi")


def filter_groups(df: DataFrame, by: Sequence[str], min_size: int) -> DataFrame:
    """All rows of groups with at least ``min_size`` rows."""
    big = df.groupBy(*by).count().filter(F.col("count") >= min_size).drop("count")
    return df.join(big, list(by), "left_semi")


def latest_per_key(df: DataFrame, key: Sequence[str], time: str, cols: Sequence[str]) -> DataFrame:
    """Per key: the newest ``time`` and each column's value on that row (NULL kept)."""
    return df.groupBy(*key).agg(
        F.max(time).alias(f"latest_{time}"), *[F.max_by(c, time).alias(c) for c in cols]
    )


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order itself).

    Spark plans a per-partition group limit before the window, so only ``k``
    rows per group reach the final ranking.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def join_with_indicator(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "right") -> DataFrame:
    """Outer-style join with ``_merge`` set to ``both``, ``left_only`` or ``right_only``."""
    l_ = left.withColumn("_in_left", F.lit(True))
    r_ = right.withColumn("_in_right", F.lit(True))
    joined = l_.join(r_, list(on), how)
    merge = (
        F.when(F.col("_in_left") & F.col("_in_right"), F.lit("both"))
        .when(F.col("_in_left"), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return joined.withColumn("_merge", merge).drop("_in_left", "_in_right")


def unmatched(dimension: DataFrame, facts: DataFrame, on: Sequence[str], count_by: Sequence[str] | None = None) -> DataFrame:
    """Dimension rows with no fact row (an anti join), optionally counted per group."""
    missing = dimension.join(facts.select(*on), list(on), "left_anti")
    if count_by:
        return missing.groupBy(*count_by).agg(F.count(F.lit(1)).alias("count"))
    return missing


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key by ``order``, as one aggregate (map-side combined)."""
    cols = [c for c in df.columns if c not in set(keys)]
    order_struct = F.struct(*[o for o in order])
    first = F.min_by(F.struct(*cols), order_struct)
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with the ``index`` (from 0) of each row within its group by ``order``, and the group's ``size``.

    Rows are sorted in sampled ranges and only the ranges are counted, so a group that holds most rows, or
    whose values begin alike, spreads over many tasks. Nulls come first and form a group. The sorted rows are checkpointed.
    """
    checkpoint_root(df.sparkSession)
    # Equal rows may stand in any order; their place in the input keeps a mass of them from one task.
    keys = [*by, *order, "_tie"]
    spread = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = spread.drop("_tie").checkpoint().withColumn("_at", F.monotonically_increasing_id())
    # The id of a row is the number of its partition, then its place in there.
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(*by, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(
        *(F.col(c).alias(f"_by_{c}") for c in by), "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size")
    )
    same = part == F.col("_part")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias("index"), "size")
