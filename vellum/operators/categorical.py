"""Categorical recoding, ordering, binning and level dictionaries.

Level lists are explicit parameters; outputs that must list every level (zero
counts included) are built from conditional aggregates over those lists, not
from joins against generated grids.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.relational import numbered


def recode(col: Column, mapping: Mapping[str, str | None], others: str = "keep") -> Column:
    """Map values by ``mapping``; unmapped values pass through (``others='keep'``) or become NULL."""
    expr = None
    for src, dst in mapping.items():
        cond = col == F.lit(src)
        value = F.lit(dst) if dst is not None else F.lit(None).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = col if others == "keep" else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def order_levels(col: Column, levels: Sequence[str]) -> tuple[Column, Column]:
    """(value, rank): values outside ``levels`` become NULL; rank is the 1-based position."""
    rank = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    kept = F.when(rank > 0, col)
    return kept, F.when(rank > 0, rank.cast("int"))


def bin_intervals(col: Column, bins: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the ``(lo, hi]`` interval holding ``col``; NULL outside every interval."""
    expr = None
    for lo, hi, label in bins:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def level_counts(df: DataFrame, columns: Mapping[str, Column], levels: Sequence[str], count_name: str) -> DataFrame:
    """Rows per ``(column, level)`` for every listed level, zeros included, in one aggregate."""
    aggs, names = [], []
    for name, col in columns.items():
        for i, lv in enumerate(levels):
            alias = f"{name}__{i}"
            aggs.append(F.count_if(col == F.lit(lv)).alias(alias))
            names.append((name, lv, i + 1, alias))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.lit(lv).alias("level"), F.lit(r).alias("level_rank"), F.col(a).alias(count_name))
        for n, lv, r, a in names
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def crosstab(df: DataFrame, row: Column, col: Column, row_levels: Sequence[str], col_levels: Sequence[str], names: tuple[str, str], count_name: str) -> DataFrame:
    """Two-way counts over all ``row_levels x col_levels`` pairs, zero-filled; missing values excluded."""
    aggs, cells = [], []
    for i, a in enumerate(row_levels):
        for j, b in enumerate(col_levels):
            alias = f"c_{i}_{j}"
            aggs.append(F.count_if((row == F.lit(a)) & (col == F.lit(b))).alias(alias))
            cells.append(F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]), F.col(alias).alias(count_name)))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def level_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, level, code)``: each column's distinct non-NULL values with their
    0-based position in ascending binary string order.

    Levels are numbered in ranges of their order, so that no task sorts a whole column of free text.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "level")
    levels = long.filter(F.col("level").isNotNull()).distinct()
    return numbered(levels, ["column_name"], ["level"]).select("column_name", "level", F.col("index").cast("int").alias("code"))


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in set(exclude)]


MISSING_LEVEL = "nan"


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``{col}_encoded``: the 0-based position of the value among the column's sorted levels.

    A missing value is a level of its own, written ``nan``. Codes are joined to the rows, so
    a column may have any number of levels.
    """
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) for c in cols}
    levels, out = level_dictionary(df.select(*(value.alias(c) for c, value in filled.items())), cols), df
    for c, value in filled.items():
        codes = levels.filter(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col("code").alias(f"{c}_encoded"))
        out = out.join(codes, value == F.col("_level")).drop("_level")
    return out


def chance_of(chi_square: float, freedom: int) -> float:
    """The probability that unrelated counts give a chi-square at least this large."""
    half = chi_square / 2
    if half <= 0:
        return 1.0
    # For whole degrees of freedom the upper tail is a finite sum.
    first = freedom % 2 / 2
    tail = math.erfc(math.sqrt(half)) if freedom % 2 else 0.0
    return tail + sum(math.exp((k + first) * math.log(half) - half - math.lgamma(k + first + 1)) for k in range(freedom // 2))


def associations(df: DataFrame, cols: Sequence[str], level: float = 0.05) -> DataFrame:
    """How strongly every two of ``cols`` go together: Pearson's chi-square of their two-way counts and Cramer's V.

    Rows with a NULL in either column of a pair don't count for it. All pairs are counted in one pass. A pair
    with fewer than two levels on a side has no statistic.
    """
    pairs = list(itertools.combinations(sorted(cols, key=str.encode), 2))
    cell = F.explode(F.array(*(F.struct(F.lit(a).alias("question_a"), F.lit(b).alias("question_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)))
    names = ["question_a", "question_b"]
    cells = df.select(cell.alias("_")).select("_.*").dropna().groupBy(*names, "a", "b").agg(F.count("*").alias("n"))
    share = F.pow("n", F.lit(2)) / F.sum("n").over(Window.partitionBy(*names, "a")) / F.sum("n").over(Window.partitionBy(*names, "b"))
    found = cells.withColumn("_share", share).groupBy(*names).agg(
        F.sum("n").alias("respondents"), F.count_distinct("a").alias("a"), F.count_distinct("b").alias("b"), F.sum("_share").alias("_share")
    )
    table = df.sparkSession.createDataFrame(pairs, names).join(found, names, "left").fillna(0, ["respondents", "a", "b"])
    fewer = F.least("a", "b")
    chi_square = F.when(fewer > 1, F.greatest(F.col("respondents") * (F.col("_share") - 1), F.lit(0.0)))
    freedom = F.when(fewer > 1, (F.col("a") - 1) * (F.col("b") - 1)).otherwise(0).cast("int")
    # One row for each pair of columns is left here.
    significant = F.udf(lambda value, df: value is not None and chance_of(value, df) < level, "boolean")
    return table.select(*names, "respondents", freedom.alias("degrees_of_freedom"), chi_square.alias("chi_square"), fewer.alias("_fewer")).select(
        *names,
        "respondents",
        "degrees_of_freedom",
        "chi_square",
        F.when(F.col("_fewer") > 1, F.sqrt(F.col("chi_square") / (F.col("respondents") * (F.col("_fewer") - 1)))).alias("cramers_v"),
        significant("chi_square", "degrees_of_freedom").alias("significant"),
    )
