"""Keyed time series: one row per ``(key, time)``, windows ordered by time.

Every window here is ``partitionBy(key).orderBy(time)`` (or a finer partition
such as key-month, which Spark serves from the same exchange). Frames count rows,
not days: neighbours are adjacent rows whatever the gap between their dates.
A rolling statistic is NULL unless its frame holds ``n`` non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def _w(key: str | Sequence[str], time: str) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(time)


def _frame(key, time: str, n: int) -> Window:
    return _w(key, time).rowsBetween(1 - n, 0)


def forward_filled(value: str, key, time: str) -> Column:
    """Latest non-NULL ``value`` at or before each row (NULL before the first)."""
    return F.last(value, ignorenulls=True).over(_w(key, time).rowsBetween(Window.unboundedPreceding, 0))


def returns(df: DataFrame, key: str, time: str, value: str, out: str = "daily_return") -> DataFrame:
    """Simple return ``p[t] / p[t-1] - 1`` on forward-filled prices.

    NULL on a key's first row, when either price is NULL, or when ``p[t-1]`` is 0.
    """
    filled = df.withColumn("_pf", forward_filled(value, key, time))
    prev = F.lag("_pf").over(_w(key, time))
    return filled.withColumn(out, F.try_divide(F.col("_pf"), prev) - F.lit(1.0)).drop("_pf")


def change_over(df: DataFrame, key: str, time: str, value: str, steps: int, out: str) -> DataFrame:
    """``p[t] / p[t-steps] - 1`` on forward-filled prices, NULL as in ``returns``."""
    filled = df.withColumn("_pf", forward_filled(value, key, time))
    prev = F.lag("_pf", steps).over(_w(key, time))
    return filled.withColumn(out, F.try_divide(F.col("_pf"), prev) - F.lit(1.0)).drop("_pf")


def fill_series(df: DataFrame, key: str, time: str, forward: str, both: str) -> DataFrame:
    """Carry ``forward`` forward; fill ``both`` forward then backward; drop rows still lacking ``forward``.

    The backward fill runs as a running frame in reverse time order; a frame that
    ends at the partition's end would cost O(n^2) per key.
    """
    back = Window.partitionBy(key).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn(forward, forward_filled(forward, key, time))
        .withColumn(both, F.coalesce(forward_filled(both, key, time), F.last(both, ignorenulls=True).over(back)))
        .filter(F.col(forward).isNotNull())
    )


def guarded(stat: Column, value: str, key, time: str, n: int) -> Column:
    """``stat`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = _frame(key, time, n)
    return F.when(F.count(value).over(frame) == n, stat.over(frame))


def rolling_stats(df: DataFrame, key: str, time: str, value: str, windows: Sequence[int] = (7, 30)) -> DataFrame:
    """Moving mean, sample standard deviation, minimum and maximum over ``n`` rows."""
    cols = {}
    for n in windows:
        cols[f"ma_{n}"] = guarded(F.avg(value), value, key, time, n)
        cols[f"std_{n}"] = guarded(F.stddev_samp(value), value, key, time, n)
        cols[f"min_{n}"] = guarded(F.min(value), value, key, time, n)
        cols[f"max_{n}"] = guarded(F.max(value), value, key, time, n)
    return df.withColumns(cols)


def rolling_corr(df: DataFrame, key: str | Sequence[str], time: str, x: str, y: str, n: int, out: str = "corr") -> DataFrame:
    """Pearson correlation of ``x`` and ``y``, which have no NULL, over the last ``n`` rows.

    NULL with fewer rows and while either is constant. A series is cut into blocks of ``n`` rows, so the last ``n``
    rows are the end of one block and the start of the next. The moments of both are running ones and are put
    together, so a row costs the same however long the frame is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    block = Window.partitionBy(*keys, "_block").rowsBetween(Window.unboundedPreceding, 0)

    def moments(w: Window) -> Column:
        stats = {
            "x": F.avg(x), "y": F.avg(y), "xx": F.covar_pop(x, x), "yy": F.covar_pop(y, y), "xy": F.covar_pop(x, y),
            "x_min": F.min(x), "x_max": F.max(x), "y_min": F.min(y), "y_max": F.max(y),
        }
        return F.struct(*[stat.over(w).alias(name) for name, stat in stats.items()])

    rows = df.withColumn("_row", F.row_number().over(_w(key, time)) - 1).withColumn("_block", F.floor(F.col("_row") / n))
    rows = rows.withColumn("_end", moments(block.orderBy(F.col(time).desc()))).withColumn("_start", moments(block.orderBy(time)))
    rows = rows.withColumn("_end", F.lag("_end", n - 1).over(_w(key, time)))
    started = F.col("_row") % n + 1
    ended = n - started

    def products(a: str, b: str) -> Column:
        apart = (F.col(f"_start.{a}") - F.col(f"_end.{a}")) * (F.col(f"_start.{b}") - F.col(f"_end.{b}"))
        return started * F.col(f"_start.{a}{b}") + ended * F.col(f"_end.{a}{b}") + apart * started * ended / n

    varies = [F.least(f"_start.{c}_min", f"_end.{c}_min") < F.greatest(f"_start.{c}_max", f"_end.{c}_max") for c in "xy"]
    corr = F.try_divide(products("x", "y"), F.sqrt(products("x", "x") * products("y", "y")))
    known = F.col("_end").isNotNull() & varies[0] & varies[1] & corr.isNotNull()
    return rows.withColumn(out, F.when(known, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))).drop("_row", "_block", "_start", "_end")


def rolling_variance(df: DataFrame, key: str, time: str, value: str, window: int = 8, out: str | None = None) -> DataFrame:
    """Sample variance of the last ``window`` rows."""
    return df.withColumn(out or f"var_{window}", guarded(F.var_samp(value), value, key, time, window))


def trend_slope(df: DataFrame, key: str, time: str, value: str, window: int = 8, out: str | None = None) -> DataFrame:
    """Least-squares slope of the last ``window`` values against their position 0..n-1.

    A closed-form window aggregate (``regr_slope``) instead of a model fit per row;
    the row number stands in for the position since a slope ignores the offset.
    """
    pos = "_pos"
    with_pos = df.withColumn(pos, F.row_number().over(_w(key, time)).cast("double"))
    slope = guarded(F.regr_slope(F.col(value), F.col(pos)), value, key, time, window)
    return with_pos.withColumn(out or f"slope_{window}", slope).drop(pos)


def volume_features(df: DataFrame, key: str, time: str, volume: str, window: int = 7) -> DataFrame:
    """Mean volume of the last ``window`` rows, today's ratio to it, and its slope."""
    if volume not in df.columns:
        return df
    ma = f"{volume}_ma_{window}"
    out = df.withColumn(ma, guarded(F.avg(volume), volume, key, time, window))
    out = out.withColumn(f"{volume}_ratio", F.try_divide(F.col(volume), F.col(ma)))
    return trend_slope(out, key, time, volume, window, out=f"{volume}_slope_{window}")


def momentum(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``rsi_14``, ``macd`` and ``macd_signal`` of a series without gaps.

    An exponential average follows from the one before it, which no window frame expresses, so each
    key's series is walked as a whole: one row per day, over the exchange that windows on ``key`` use.
    The relative strength needs 14 changes; it is NULL before, and while the value has never moved.
    """

    def smooth(values: pd.Series, alpha: float) -> pd.Series:
        return values.ewm(alpha=alpha, adjust=False).mean()

    def strength(changes: pd.Series, n: int = 14) -> pd.Series:
        # The first average is the plain mean of n changes.
        return smooth(pd.concat([changes.iloc[1 : n + 1].rolling(n).mean().iloc[n - 1 :], changes.iloc[n + 1 :]]), 1 / n)

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time, ignore_index=True)
        macd = smooth(rows[value], 2 / 13) - smooth(rows[value], 2 / 27)
        change = rows[value].diff()
        up, down = strength(change.clip(lower=0)), strength(-change.clip(upper=0))
        return rows.assign(rsi_14=100 * up / (up + down).where(up + down > 0), macd=macd, macd_signal=smooth(macd, 2 / 10))

    added = [StructField(name, DoubleType()) for name in ("rsi_14", "macd", "macd_signal")]
    return df.groupBy(key).applyInPandas(walk, StructType(df.schema.fields + added))


def lag_features(df: DataFrame, key: str | Sequence[str], time: str, value: str, lags: int = 7, target: str = "target") -> DataFrame:
    """Lags 1..``lags`` of ``value`` and the next row's value as ``target``."""
    w = _w(key, time)
    cols = {f"lag_{k}": F.lag(value, k).over(w) for k in range(1, lags + 1)}
    cols[target] = F.lead(value, 1).over(w)
    return df.withColumns(cols)


def drop_incomplete(df: DataFrame, lags: int = 7, target: str = "target") -> DataFrame:
    """Rows that have every lag and the target."""
    return df.dropna(subset=[f"lag_{k}" for k in range(1, lags + 1)] + [target])


def rebase(df: DataFrame, key: str, time: str, value: str, base: float = 100.0, out: str = "rebased") -> DataFrame:
    """``value`` scaled so that the key's first non-NULL value equals ``base``.

    NULL where the value is NULL, before the first non-NULL value, or when that
    first value is 0.
    """
    first = F.first(value, ignorenulls=True).over(_w(key, time).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(out, F.try_divide(F.col(value), first) * F.lit(base))


RISK_LEVELS = ("High Risk", "Medium Risk", "Low Risk")


def risk_by_period(
    df: DataFrame,
    key: str,
    time: str,
    ret: str,
    period: str,
    high: float = 0.5,
    medium: float = 0.2,
    cumulative: bool = True,
) -> DataFrame:
    """Label each ``(key, period)`` by its worst drop; one row per key-period with ``days``.

    ``ret`` holds returns computed over the whole series, so a period's first row
    uses the previous period's last price. In cumulative mode the drop at ``t`` is
    ``1 - (1 + r[t]) (1 + r[t+1])`` with ``t+1`` inside the same period (the
    period's last row has none); otherwise it is ``-r[t]``. A drop of at least
    ``high`` gives High Risk, else at least ``medium`` Medium Risk, else Low Risk.
    """
    if cumulative:
        nxt = F.lead(ret).over(_w([key, period], time))
        drop = F.lit(1.0) - (F.lit(1.0) + F.col(ret)) * (F.lit(1.0) + nxt)
    else:
        drop = -F.col(ret)
    worst = F.max("_drop")
    label = (
        F.when(worst >= high, F.lit(RISK_LEVELS[0]))
        .when(worst >= medium, F.lit(RISK_LEVELS[1]))
        .otherwise(F.lit(RISK_LEVELS[2]))
    )
    return (
        df.withColumn("_drop", drop)
        .groupBy(key, period)
        .agg(label.alias("risk_category"), F.count(F.lit(1)).alias("days"))
    )


def risk_label(
    df: DataFrame,
    key: str,
    time: str,
    ret: str,
    period: str,
    high: float = 0.5,
    medium: float = 0.2,
    out: str = "risk_category",
) -> DataFrame:
    """Every row labelled with its key-period's risk (as ``risk_by_period``, cumulative mode).

    Computed with windows over ``(key, period)``, which reuse the exchange on
    ``key``, so the label joins no aggregate back onto the rows.
    """
    nxt = F.lead(ret).over(_w([key, period], time))
    drop = F.lit(1.0) - (F.lit(1.0) + F.col(ret)) * (F.lit(1.0) + nxt)
    worst = F.max("_drop").over(Window.partitionBy(key, period))
    label = (
        F.when(worst >= high, F.lit(RISK_LEVELS[0]))
        .when(worst >= medium, F.lit(RISK_LEVELS[1]))
        .otherwise(F.lit(RISK_LEVELS[2]))
    )
    return df.withColumn("_drop", drop).withColumn(out, label).drop("_drop")


def drop_recovery(
    df: DataFrame, key: str, time: str, value: str, drops: int = 3, carry: Sequence[str] = ()
) -> DataFrame:
    """Events where ``drops`` consecutive falls end at ``t`` and ``t+1`` rises.

    NULL values are removed before neighbours are taken. The condition is
    ``p[t] < p[t-1] < ... < p[t-drops]`` and ``p[t+1] > p[t]``, all strict, so a
    longer fall counts once, at its bottom. Returns one row per key with at least
    one event: ``drop_events`` and ``avg_rebound_pct``, the mean of
    ``(p[t+1] - p[t]) / p[t] * 100`` rounded half-up to 2 places. Columns in
    ``carry`` must be constant per key and are passed through.
    """
    w = _w(key, time)
    s = df.filter(F.col(value).isNotNull())
    prev = [F.col(value)] + [F.lag(value, k).over(w) for k in range(1, drops + 1)]
    cond = F.lit(True)
    for a, b in zip(prev[:-1], prev[1:]):
        cond = cond & (a < b)
    nxt = F.lead(value).over(w)
    cond = cond & (nxt > F.col(value))
    rebound = (nxt - F.col(value)).cast("double") / F.col(value).cast("double") * F.lit(100.0)
    events = s.select(key, *carry, F.when(cond, rebound).alias("_rebound"), cond.alias("_event"))
    return (
        events.filter(F.col("_event"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("drop_events"),
            F.round(F.avg("_rebound"), 2).alias("avg_rebound_pct"),
            *[F.first(c).alias(c) for c in carry],
        )
    )


def floored_running_total(
    df: DataFrame,
    key: str,
    time: str,
    delta: str,
    reset: Column,
    out: str = "balance",
    chunk: Column | None = None,
) -> DataFrame:
    """Balance ``x[t] = max(0, x[t-1] + delta[t])`` per key, set to 0 on reset rows.

    Closed form with running window aggregates. With prefix sums ``P`` of the
    steps since the last reset (the reset row itself contributes 0) and incoming
    balance ``x0``, ``x[t] = P[t] - min(-x0, min_{k<=t} P[k])``.

    Without ``chunk`` each key is one window partition. With ``chunk`` (for
    example the event day) a key's rows are split into chunks that are scanned
    independently; each chunk acts on its incoming balance as
    ``x -> max(x + s, c)`` (or as a constant after a reset), and those small
    per-chunk summaries are composed in order per key to give every chunk its
    incoming balance. A key holding a large share of all rows is then spread
    over as many tasks as it has chunks.
    """
    if chunk is None:
        chunk = F.lit(0)
    rows = df.withColumn("_chunk", chunk).withColumn("_reset", F.coalesce(reset, F.lit(False)))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_seg", F.sum(F.col("_reset").cast("int")).over(in_chunk))
    step = F.when(F.col("_reset"), F.lit(0.0)).otherwise(F.coalesce(F.col(delta).cast("double"), F.lit(0.0)))
    run = Window.partitionBy(key, "_chunk", "_seg").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_step", step).withColumn("_p", F.sum("_step").over(run))
    rows = rows.withColumn("_m", F.min("_p").over(run))

    # One summary row per (key, chunk): out(x) = max(x + s, c), or the constant c after a reset.
    last = F.max_by(F.struct("_p", "_m", "_seg"), time)
    summary = rows.groupBy(key, "_chunk").agg(last.alias("_last"), F.max(F.col("_reset").cast("int")).alias("_has_reset"))
    summary = summary.select(
        key,
        "_chunk",
        (F.col("_has_reset") == 1).alias("_hr"),
        F.when(F.col("_has_reset") == 1, F.lit(0.0)).otherwise(F.col("_last._p")).alias("_s"),
        (F.col("_last._p") - F.least(F.lit(0.0), F.col("_last._m"))).alias("_c"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_cseg", F.sum(F.col("_hr").cast("int")).over(by_chunk))
    seg_run = Window.partitionBy(key, "_cseg").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_t", F.sum("_s").over(seg_run))
    summary = summary.withColumn("_a", F.max(F.col("_c") - F.col("_t")).over(seg_run))
    base = F.when(F.col("_cseg") == 0, F.greatest(F.col("_a"), F.lit(0.0))).otherwise(F.col("_a"))
    summary = summary.withColumn("_xout", F.col("_t") + base)
    incoming = summary.select(
        key, "_chunk", F.coalesce(F.lag("_xout").over(Window.partitionBy(key).orderBy("_chunk")), F.lit(0.0)).alias("_xin")
    )
    joined = rows.join(incoming, [key, "_chunk"])
    value = F.when(F.col("_seg") == 0, F.col("_p") - F.least(-F.col("_xin"), F.col("_m"))).otherwise(
        F.col("_p") - F.least(F.lit(0.0), F.col("_m"))
    )
    return joined.withColumn(out, value).drop("_chunk", "_reset", "_seg", "_step", "_p", "_m", "_xin")
