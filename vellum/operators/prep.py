"""Preparing tables for models: splits, imputation, encoding and scaling.

Fitted steps compute a few statistics with one aggregate over the training rows
(a handful of numbers comes back to the driver) and then apply them to any rows as a
plain projection, so train and test are transformed identically and nothing is
fitted on test rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vellum.operators.categorical import level_dictionary


def row_at(df: DataFrame, time: str, tiebreak: Sequence[str], positions: Sequence[int]) -> list[Row]:
    """The rows at the given 0-based positions in order of ``time``, then ``tiebreak``; those past the end are left out.

    Rows are counted per time value, so only those of the time values that hold a position are sorted.
    """
    counts = df.groupBy(time).agg(F.count("*").alias("_n"))
    # The window runs over one row per distinct time value, not over the rows.
    before = F.sum("_n").over(Window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    holds = reduce(or_, [(F.col("_first") <= p) & (p < F.col("_first") + F.col("_n")) for p in positions], F.lit(False))
    found = []
    for held in counts.withColumn("_first", before).filter(holds).orderBy("_first").collect():
        rows = df.filter(F.col(time).eqNullSafe(F.lit(held[time]))).select(time, *tiebreak).orderBy(*tiebreak)
        found += [rows.offset(p - held._first).first() for p in sorted(positions) if held._first <= p < held._first + held._n]
    return found


def time_periods(df: DataFrame, time: str, tiebreak: Sequence[str], starts: Sequence[int], out: str = "period") -> DataFrame:
    """Add the period of every row: how many of the positions ``starts`` it has reached in order of ``time``, then ``tiebreak``.

    ``time`` and ``tiebreak`` together tell rows apart. Rows are compared with the first row of each period,
    so none is moved or numbered.
    """
    keys = [time, *tiebreak]
    value = lambda row: F.struct(*[F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in keys])
    reached = [(F.struct(*keys) >= value(row)).cast("int") for row in row_at(df, time, tiebreak, starts)]
    return df.withColumn(out, reduce(add, reached, F.lit(0)))


def temporal_split(df: DataFrame, time: str, tiebreak: Sequence[str], test_size: float = 0.2) -> DataFrame:
    """Add ``split``: the first ``int(n * (1 - test_size))`` rows by ``time``, then ``tiebreak``, are ``train``."""
    cut = int(df.count() * (1.0 - test_size))
    periods = time_periods(df, time, tiebreak, [cut], "_period")
    return periods.withColumn("split", F.when(F.col("_period") == 0, "train").otherwise("test")).drop("_period")


def _hash_bucket(seed: int, id_col: str, bits: int) -> tuple[Column, Column]:
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return h, F.shiftrightunsigned(h, 64 - bits)


def hash_split(df: DataFrame, id_col: str, test_fraction: float, seed: int = 42, bits: int = 16) -> DataFrame:
    """Add ``split`` with exactly ``ceil(n * test_fraction)`` seeded ``test`` rows.

    Rows are ordered by a seeded hash of ``id_col`` (ties by the id), so the
    split depends only on the seed and the data, never on partitioning. Rows are
    counted per bucket of the hash's top ``bits`` bits (a small table), which
    fixes the boundary bucket; only that bucket's rows are ranked, everything
    else is decided by its bucket alone.
    """
    n = df.count()
    k = math.ceil(n * test_fraction)
    h, bucket = _hash_bucket(seed, id_col, bits)
    hashed = df.withColumn("_h", h).withColumn("_b", bucket)
    counts = hashed.groupBy("_b").count().orderBy("_b").collect()  # at most 2**bits small rows
    taken, boundary, need = 0, -1, 0
    for row in counts:
        if k > 0 and taken + row["count"] >= k:
            boundary, need = row["_b"], k - taken
            break
        taken += row["count"]
    edge = hashed.filter(F.col("_b") == boundary)
    # One bucket holds about n / 2**bits rows, so this window stays small.
    edge = edge.withColumn("_test", F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col)) <= need)
    rest = hashed.filter(F.col("_b") != boundary).withColumn("_test", F.col("_b") < boundary)
    out = rest.unionByName(edge)
    return out.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "_b", "_test"
    )


def ordered_rank(df: DataFrame, by: Sequence[str], id_col: str, seed: int = 42, bits: int = 12, out: str = "rank") -> DataFrame:
    """Exact 0-based position of each row within ``by`` in seeded hash order of ``id_col``.

    Rows are numbered inside ``(by, hash bucket)`` partitions and offset by the
    counts of earlier buckets, so even a group holding most rows is spread over
    ``2**bits`` window partitions instead of one.
    """
    h, bucket = _hash_bucket(seed, id_col, bits)
    hashed = df.withColumn("_h", h).withColumn("_b", bucket)
    counts = hashed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    inner = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", id_col)) - 1
    ranked = hashed.withColumn("_r", inner).join(offsets, [*by, "_b"])
    return ranked.withColumn(out, F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def fit_standard(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column (a zero deviation becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        out[c] = (m if m is not None else 0.0, s if s else 1.0)
    return out


def apply_standard(df: DataFrame, stats: dict[str, tuple[float, float]], rename: dict[str, str] | None = None) -> DataFrame:
    rename = rename or {}
    return df.withColumns({rename.get(c, c): (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and range per column (a zero range becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = train.agg(*aggs).first()
    out = {}
    for c in cols:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        lo = lo if lo is not None else 0.0
        rng = (hi - lo) if hi is not None and hi != lo else 1.0
        out[c] = (float(lo), float(rng))
    return out


def apply_minmax(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - min) / range`` with the fitted values; not clipped."""
    return df.withColumns({c: (F.col(c) - F.lit(lo)) / F.lit(r) for c, (lo, r) in stats.items()})


def fit_means(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    row = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_modes(train: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Most frequent non-NULL value per column (ties: smallest)."""
    row = train.agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill(df: DataFrame, values: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def one_hot_vectors(df: DataFrame, train: DataFrame, cols: Sequence[str], drop_first: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Add ``{col}_vector``: a sparse vector with a place for each of the column's levels in ``train``, in binary order.

    Other values and NULL give zeros, and so does the first level with ``drop_first``. Levels are numbered
    in a table that is joined to the rows, so a column may have any number. Also returns the length of each
    vector; a column without a place to fill gets none.
    """
    levels = level_dictionary(train, cols).withColumn("code", F.col("code") - int(drop_first)).filter("code >= 0")
    sizes = {r.column_name: r["count"] for r in levels.groupBy("column_name").count().collect()}
    sizes = {c: sizes[c] for c in cols if c in sizes}
    if not sizes:
        return df, {}
    for c, size in sizes.items():
        codes = levels.filter(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col("code").alias("_code"))
        # A code past the last level stands for none of them.
        code = F.coalesce("_code", F.lit(size)).cast("double")
        df = df.join(codes, F.col(c).cast("string") == F.col("_level"), "left").withColumn(f"_{c}_code", code).drop("_level", "_code")
    encoder = OneHotEncoder(inputCols=[f"_{c}_code" for c in sizes], outputCols=[f"{c}_vector" for c in sizes], handleInvalid="keep")
    largest = df.sparkSession.createDataFrame([[size - 1.0 for size in sizes.values()]], [f"_{c}_code" for c in sizes])
    return encoder.fit(largest).transform(df).drop(*encoder.getInputCols()), sizes


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_first: bool = False, keep_source: bool = False) -> DataFrame:
    """0/1 columns ``{col}_{level}`` for the given levels; other values and NULL give all zeros."""
    cols = {}
    for c, lv in levels.items():
        for level in lv[1:] if drop_first else lv:
            cols[f"{c}_{level}"] = F.when(F.col(c) == F.lit(level), 1).otherwise(0)
    out = df.withColumns(cols)
    return out if keep_source else out.drop(*levels.keys())


def log1p_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``{col}_log = ln(1 + col)`` for each listed column with no negative value anywhere.

    One aggregate finds each column's minimum; a column that is absent or has any
    negative value is skipped.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    mins = df.agg(*[F.min(c).alias(c) for c in present]).first()
    ok = [c for c in present if mins[c] is None or mins[c] >= 0]
    return df.withColumns({f"{c}_log": F.log1p(F.col(c).cast("double")) for c in ok})


def sentinel_to_null(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("?",)) -> DataFrame:
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in cols})


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def vector(cols: Sequence[str]) -> Column:
    """Dense feature vector of the listed numeric columns."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
