"""Statistics behind charts: histograms, box plots, 2-D counts, mosaic shares, LOWESS.

Charts need a handful of numbers per bar or box, not the rows. Each function
returns those numbers as a small DataFrame.

Exact quantiles are computed from value counts: rows are first reduced to
``(group, value, count)`` with map-side combining, and order statistics are then
located with running counts over that table. Memory therefore follows the number
of distinct values in a group, not its rows, so a group holding a third of the
data costs no more than its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import checkpoint_root


# -- histograms -------------------------------------------------------------------------------


def _bin_of(x: Column, lo: float, width: float, bins: int) -> Column:
    """Bin 1..bins of ``x``: the number of edges ``lo + j * width`` (j = 1..bins-1) at or below it, plus one.

    Counting edges keeps every value consistent with the reported bounds; the
    maximum falls in the last bin.
    """
    if width == 0:
        return F.lit(1)
    b = F.lit(1)
    for j in range(1, bins):
        b = b + F.when(x >= F.lit(lo + j * width), 1).otherwise(0)
    return b


def histogram(df: DataFrame, col: str, bins: int = 10, count_name: str = "count") -> DataFrame:
    """Equal-width bins from min to max: ``bin, lower, upper, count``, empty bins kept.

    Bin ``b`` holds ``[lower, upper)``; the last bin also holds the maximum. When
    all values are equal, bin 1 holds them and every bound equals that value.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, {count_name} long")
    width = (hi - lo) / bins
    counts = vals.groupBy(_bin_of(F.col("x"), lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    upper = F.lit(lo) + F.col("bin") * F.lit(width)
    return grid.join(counts, "bin", "left").select(
        "bin",
        lower.alias("lower"),
        (F.lit(hi) if width == 0 else upper).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 10, count_name: str = "count") -> DataFrame:
    """Counts per non-empty ``(x_bin, y_bin)`` cell of two equal-width binnings."""
    vals = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    r = vals.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return df.sparkSession.createDataFrame([], f"{x}_bin int, {y}_bin int, {count_name} long")
    bx = _bin_of(F.col("x"), r[0], (r[1] - r[0]) / bins, bins)
    by = _bin_of(F.col("y"), r[2], (r[3] - r[2]) / bins, bins)
    return vals.groupBy(bx.cast("int").alias(f"{x}_bin"), by.cast("int").alias(f"{y}_bin")).agg(
        F.count(F.lit(1)).alias(count_name)
    )


# -- quantiles and box plots ------------------------------------------------------------------


def value_counts_by(df: DataFrame, by: Sequence[str], col: str, ranges: int = 64) -> DataFrame:
    """``(by..., v, c)`` with running positions ``start`` (0-based) and ``stop`` and group size ``n``.

    Each group's values are cut into ranges of about equal size. A value is numbered within its range,
    after the rows of all lower ranges, so that no task sorts a whole column.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("v")).agg(F.count("*").alias("c"))
    # Groups are compared as a struct, in which NULL keys are equal.
    counts = counts.withColumn("_group", F.struct(*by, F.lit(0).alias("_all")))
    bounds = counts.groupBy("_group").agg(F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 1000).alias("_bounds"))
    ranged = counts.join(bounds, "_group").withColumn("_range", F.size(F.filter("_bounds", lambda bound: bound < F.col("v"))))
    sizes = ranged.groupBy("_group", "_range").agg(F.sum("c").alias("_rows"))
    lower = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_range")) - F.col("_rows")
    sizes = sizes.select("_group", "_range", lower.alias("_lower"), F.sum("_rows").over(Window.partitionBy("_group")).alias("n"))
    inside = F.sum("c").over(Window.partitionBy("_group", "_range").orderBy("v"))
    placed = ranged.withColumn("_inside", inside).join(sizes, ["_group", "_range"]).withColumn("stop", F.col("_lower") + F.col("_inside"))
    return placed.select(*by, "v", "c", "stop", (F.col("stop") - F.col("c")).alias("start"), "n")


def _order_stat(pos: Column) -> Column:
    """Value whose position range covers index ``pos``, as an aggregate over value counts."""
    return F.max(F.when((F.col("start") <= pos) & (pos < F.col("stop")), F.col("v")))


def quantiles_from_counts(vc: DataFrame, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles (position ``p * (n - 1)``) per group from value counts."""
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [_order_stat(lo).alias(f"_{name}_lo"), _order_stat(hi).alias(f"_{name}_hi"), F.first(pos - lo).alias(f"_{name}_f")]
    g = vc.groupBy(*by) if by else vc.groupBy()
    out = g.agg(*aggs)
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out = out.withColumn(name, lo + f * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_f")
    return out


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``col`` per group, with the group's non-NULL count ``n``."""
    return quantiles_from_counts(value_counts_by(df, by, col), by, probs)


def box_stats(df: DataFrame, by: Sequence[str], col: str, mean_name: str | None = None) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR of the quartiles, outlier count.

    Columns: ``by..., n, q1, median, q3, lower_whisker, upper_whisker, outliers``
    and the group mean as ``mean_name`` when given.
    """
    vc = value_counts_by(df, by, col)
    q = quantiles_from_counts(vc, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("_iqr", F.col("q3") - F.col("q1")).select(
        *by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lf"),
        (F.col("q3") + 1.5 * F.col("_iqr")).alias("_uf"),
    )
    j = vc.drop("n").join(fences, list(by)) if by else vc.drop("n").join(fences)
    aggs = [
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")), F.col("c")).otherwise(0)).alias("outliers"),
        F.sum(F.col("v") * F.col("c")).alias("_sum"),
    ]
    keys = [*by, "n", "q1", "median", "q3"]
    out = j.groupBy(*keys).agg(*aggs)
    cols = [*keys, "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers")]
    if mean_name:
        cols.append((F.col("_sum") / F.col("n")).alias(mean_name))
    return out.select(*cols)


# -- categorical shares ------------------------------------------------------------------------


def mosaic_shares(cells: DataFrame, row: str, col: str, count: str) -> DataFrame:
    """Joint, conditional (within row) and marginal row shares of a small two-way table."""
    total = F.sum(count).over(Window.partitionBy())
    row_total = F.sum(count).over(Window.partitionBy(row))
    return cells.select(
        row,
        col,
        count,
        F.try_divide(F.col(count).cast("double"), total).alias("joint_share"),
        F.try_divide(F.col(count).cast("double"), row_total).alias("conditional_share"),
        F.try_divide(row_total.cast("double"), total).alias("degree_share"),
    )


# -- LOWESS ---------------------------------------------------------------------------------------


#: Places at most where a group's trend is fitted; between them it is interpolated.
ANCHORS = 500


def lowess(df: DataFrame, x: str, y: str, by: Sequence[str] = (), frac: float = 2.0 / 3.0, iters: int = 3) -> DataFrame:
    """Robust locally weighted linear trend of ``y`` on ``x`` per group, at every distinct ``x``.

    For a place ``x0`` the bandwidth ``h`` is the distance to its ``ceil(frac * n)``-th nearest row; rows
    get tricube weights ``(1 - |d/h|^3)^3`` and a weighted least-squares line is evaluated at ``x0``. Each
    robustness step reweights rows by the bisquare of their residual over six times the median absolute
    residual (approximate median).

    The distinct ``x`` of a group are cut into up to ``ANCHORS`` cells. Rows are reduced to weighted sums
    per cell, and the line is fitted at the cells' upper ends, so the work per row stays the same
    however many values ``x`` has. With no more values than ``ANCHORS``, such as years, each has a cell of its own and
    nothing is interpolated. The rows are checkpointed once; each robustness step reads them with the
    previous fit, so the plan does not grow with the steps. Returns ``by..., x, fitted, n``.
    """
    by = list(by)
    checkpoint_root(df.sparkSession)
    rows = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna(subset=["_x", "_y"])
    base = _with_cells(rows, by).checkpoint(eager=True)
    fitted = _lowess_pass(base.withColumn("_rw", F.lit(1.0)), by, frac)
    for _ in range(iters):
        fitted = fitted.checkpoint(eager=True)
        res = base.join(fitted, [*by, "_cell"]).withColumn("_r", F.abs(F.col("_y") - _between()))
        med = res.groupBy(*by).agg(F.percentile_approx("_r", 0.5, 10000).alias("_mad"))
        res = res.join(med, by) if by else res.join(med)
        u = F.try_divide(F.col("_r"), F.lit(6.0) * F.col("_mad"))
        bisq = F.when(F.col("_mad") == 0, F.lit(1.0)).when(F.abs(u) < 1, F.pow(F.lit(1.0) - u * u, 2)).otherwise(0.0)
        fitted = _lowess_pass(res.select(*base.columns, bisq.alias("_rw")), by, frac)
    places = base.select(*by, "_cell", "_x").distinct()
    return places.join(fitted, [*by, "_cell"]).select(*by, F.col("_x").alias(x), _between().alias("fitted"), "n")


def _with_cells(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with the cell that holds ``_x``: cells end at quantiles of the group's distinct values, the first at the lowest."""
    quantiles = F.percentile_approx("_x", [i / ANCHORS for i in range(1, ANCHORS + 1)], 100 * ANCHORS)
    ends = rows.select(*by, "_x").distinct().groupBy(*by).agg(F.array_distinct(F.concat(F.array(F.min("_x")), quantiles)).alias("_ends"))
    joined = rows.join(ends, by) if by else rows.join(ends)
    return joined.withColumn("_cell", F.size(F.filter("_ends", lambda end: end < F.col("_x")))).withColumn("_end", F.get("_ends", "_cell")).drop("_ends")


def _between() -> Column:
    """The trend at ``_x``, from the fits at the end of its cell and of the one before."""
    share = (F.col("_x0") - F.col("_x")) / (F.col("_x0") - F.col("_before"))
    return F.when(F.col("_x") == F.col("_x0"), F.col("_fit")).otherwise(F.col("_fit") + share * (F.col("_fit_before") - F.col("_fit")))


def _lowess_pass(rows: DataFrame, by: list[str], frac: float) -> DataFrame:
    """``_cell, _x0, _fit, _before, _fit_before, n`` for every cell: the trend at its end and at the end before."""
    x, y, weight = F.col("_x"), F.col("_y"), F.col("_rw")
    sums = {"_w": weight, "_wx": weight * x, "_wxx": weight * x * x, "_wy": weight * y, "_wxy": weight * x * y}
    cells = rows.groupBy(*by, "_cell", "_end").agg(
        F.count(F.lit(1)).alias("_c"), ((F.min(x) + F.max(x)) / 2).alias("_middle"), *(F.sum(value).alias(name) for name, value in sums.items())
    )
    cells = cells.withColumn("n", F.sum("_c").over(Window.partitionBy(*by)))
    places = cells.select(*by, F.col("_cell").alias("_at"), F.col("_end").alias("_x0"))
    pairs = (places.join(cells, by) if by else places.join(cells)).withColumn("_d", F.abs(F.col("_middle") - F.col("_x0")))
    # Bandwidth: the distance at which the running row count reaches ceil(frac * n).
    place = Window.partitionBy(*by, "_at")
    pairs = pairs.withColumn("_cum", F.sum("_c").over(place.orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)))
    pairs = pairs.withColumn("_h", F.min(F.when(F.col("_cum") >= F.ceil(F.lit(frac) * F.col("n")), F.col("_d"))).over(place))
    u = F.when(F.col("_h") > 0, F.col("_d") / F.col("_h")).otherwise(F.when(F.col("_d") == 0, 0.0).otherwise(1.0))
    near = F.when(u < 1, F.pow(F.lit(1.0) - F.pow(u, 3), 3)).otherwise(0.0)
    fit = pairs.groupBy(*by, "_at", "_x0", "n").agg(*(F.sum(near * F.col(name)).alias(name) for name in sums))
    mean_x, mean_y = F.try_divide("_wx", "_w"), F.try_divide("_wy", "_w")
    spread = F.try_divide("_wxx", "_w") - mean_x * mean_x
    slope = F.when(spread > 1e-12, (F.try_divide("_wxy", "_w") - mean_x * mean_y) / spread).otherwise(0.0)
    fit = fit.select(*by, F.col("_at").alias("_cell"), "_x0", (mean_y + slope * (F.col("_x0") - mean_x)).alias("_fit"), "n")
    earlier = Window.partitionBy(*by).orderBy("_cell")
    return fit.withColumns({"_before": F.lag("_x0").over(earlier), "_fit_before": F.lag("_fit").over(earlier)})
