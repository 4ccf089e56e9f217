"""Prices looked at over time: what was known when, how deep coins fell, and where they may go next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.plans.prices import DAILY_STORE_SQL, daily, price_store

VALUES = ["price_usd", "volume_usd", "market_cap_usd"]


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a coin's day has ever had, with the time from and until which it was the stored one.

    Deliveries are taken in landing order, and neighbours with equal values form one version. ``valid_to`` is
    NULL for the version that the store holds now.
    """
    key = ["coin_id", "price_date"]
    latest = F.max_by(F.struct(*VALUES), F.struct("batch_id", "checksum")).alias("values")
    landed = price_store(spark, data_dir).deliveries().groupBy(*key, "landed_at").agg(latest)
    order = Window.partitionBy(*key).orderBy("landed_at")
    changed = F.row_number().over(order).alias("_n"), F.lag("values").over(order).alias("_before")
    versions = landed.select("*", *changed).filter((F.col("_n") == 1) | ~F.col("values").eqNullSafe(F.col("_before")))
    return versions.select(
        *key,
        F.row_number().over(order).cast("int").alias("revision"),
        "values.*",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
    )


def prices_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime) -> DataFrame:
    """The daily values as they stood at ``instant``."""
    at = F.lit(instant)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return price_revisions(spark, data_dir).filter(known).select("coin_id", "price_date", *VALUES)


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of a coin by a fifth or more from its record price: how deep it went and how long the recovery took.

    A row at or above all earlier prices opens a stretch that holds the fall after it, so a stretch of several
    rows is a peak and its fall, and the next stretch begins with the recovery.
    """
    order = Window.partitionBy("coin_id").orderBy("price_date")
    record = F.max("price_usd").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = daily(spark, data_dir).filter("price_usd >= 0").select("coin_id", "price_date", "price_usd", record.alias("_record"))
    opens = F.when(F.col("_record").isNull() | (F.col("price_usd") >= F.col("_record")), 1).otherwise(0)
    stretches = rows.withColumn("_stretch", F.sum(opens).over(order)).groupBy("coin_id", "_stretch").agg(
        F.min("price_date").alias("peak_date"),
        F.max("price_date").alias("_last"),
        F.max("price_usd").alias("_peak"),
        F.min_by(F.struct("price_date", "price_usd"), F.struct("price_usd", "price_date")).alias("_trough"),
    )
    following = F.lead("peak_date").over(Window.partitionBy("coin_id").orderBy("_stretch"))
    deep = (F.col("_peak") > 0) & (5 * F.col("_trough.price_usd") <= 4 * F.col("_peak"))  # exact in decimals
    return stretches.withColumn("recovery_date", following).filter(deep).select(
        "coin_id",
        "peak_date",
        F.col("_trough.price_date").alias("trough_date"),
        "recovery_date",
        (1 - F.col("_trough.price_usd").cast("double") / F.col("_peak").cast("double")).alias("depth"),
        F.date_diff(F.coalesce("recovery_date", "_last"), "peak_date").alias("days"),
    )


# -- the next seven days ----------------------------------------------------------------------------

LEAST_ROWS = 180
MOST_ORDER = 7
STEPS = 7
COVERAGE = NormalDist().inv_cdf(0.975)


def fit_changes(changes: np.ndarray) -> tuple[np.ndarray, float]:
    """Intercept and coefficients of the autoregression with the lowest AIC, and the variance of its errors.

    All orders are fitted to the changes that have ``MOST_ORDER`` others before them; one without a unique solution is left out.
    """
    target, count = changes[MOST_ORDER:], len(changes) - MOST_ORDER
    lags = np.column_stack([np.ones(count), *(changes[MOST_ORDER - k : -k] for k in range(1, MOST_ORDER + 1))])
    best = (np.inf, np.zeros(1), 0.0)
    for order in range(MOST_ORDER + 1):
        fitted, _, rank, _ = np.linalg.lstsq(lags[:, : order + 1], target, rcond=None)
        if rank <= order:
            continue
        squares = float(((target - lags[:, : order + 1] @ fitted) ** 2).sum())
        score = (count * np.log(squares / count) if squares else -np.inf) + 2 * order
        if score < best[0] or order == 0:
            best = (score, fitted, squares / (count - order - 1))
    return best[1], best[2]


def forecast_changes(changes: np.ndarray, fitted: np.ndarray, variance: float) -> Iterator[tuple[float, float]]:
    """For each step ahead, the sum of the predicted changes and its standard deviation."""
    past, weights, total, spread = list(changes), [], 0.0, 0.0
    for _ in range(STEPS):
        order = len(fitted) - 1
        past.append(float(fitted[0] + sum(fitted[k] * past[-k] for k in range(1, order + 1))))
        total += past[-1]
        # How much an error made some steps ago still moves a change, and so the sum of all changes since.
        weights.append(sum(fitted[k] * weights[-k] for k in range(1, min(order, len(weights)) + 1)) if weights else 1.0)
        spread += sum(weights) ** 2
        yield total, float(np.sqrt(variance * spread))


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's price for the next seven days with the range that holds it in 95 of 100 cases.

    The model explains a day's change of the logarithm by those before it; every coin has its own, of the order that
    suits it best. Coins need 180 priced days.
    """
    priced = daily(spark, data_dir).filter("price_usd > 0").select("coin_id", "price_date", F.col("price_usd").cast("double").alias("price"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["coin_id", "step", "forecast_date", "model_order", "predicted", "lower", "upper"]
        if len(rows) < LEAST_ROWS:
            return pd.DataFrame(columns=columns)
        rows = rows.sort_values("price_date")
        changes = np.diff(np.log(rows["price"].to_numpy()))
        fitted, variance = fit_changes(changes)
        coin, day, price = rows["coin_id"].iloc[-1], rows["price_date"].iloc[-1], rows["price"].iloc[-1]
        return pd.DataFrame(
            [
                (coin, step, day + dt.timedelta(days=step), len(fitted) - 1, *(price * np.exp(total + z * spread) for z in (0.0, -COVERAGE, COVERAGE)))
                for step, (total, spread) in enumerate(forecast_changes(changes, fitted, variance), 1)
            ],
            columns=columns,
        )

    schema = "coin_id string, step int, forecast_date date, model_order int, predicted double, lower double, upper double"
    return priced.groupBy("coin_id").applyInPandas(forecast, schema)


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

PRICE_REVISIONS_SQL = DAILY_STORE_SQL.rstrip() + """
, landed AS (
    SELECT coin_id, price_date, landed_at,
           CASE WHEN json_type(content, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.current_price.usd') AS DECIMAL(20, 8)) END AS price_usd,
           CASE WHEN json_type(content, '$.market_data.total_volume.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume_usd,
           CASE WHEN json_type(content, '$.market_data.market_cap.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_cap_usd
    FROM ranked
    QUALIFY row_number() OVER (PARTITION BY coin_id, price_date, landed_at ORDER BY batch_id DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w AS n, lag(price_usd) OVER w AS p, lag(volume_usd) OVER w AS v, lag(market_cap_usd) OVER w AS c
    FROM landed WINDOW w AS (PARTITION BY coin_id, price_date ORDER BY landed_at)
), versions AS (
    SELECT * FROM compared
    WHERE n = 1 OR price_usd IS DISTINCT FROM p OR volume_usd IS DISTINCT FROM v OR market_cap_usd IS DISTINCT FROM c
)
SELECT coin_id, price_date, CAST(row_number() OVER w AS INTEGER) AS revision, price_usd, volume_usd, market_cap_usd,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY coin_id, price_date ORDER BY landed_at)
"""

PRICE_DRAWDOWNS_SQL = DAILY_STORE_SQL.rstrip() + """
, s AS (SELECT coin_id, price_date AS d, price_usd AS p FROM daily WHERE price_usd >= 0),
seen AS (
    SELECT *, max(p) OVER (PARTITION BY coin_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           lead(p) OVER (PARTITION BY coin_id ORDER BY d) AS next
    FROM s
), peaks AS (
    SELECT coin_id, d AS peak_date, p AS peak,
           (SELECT min(r.d) FROM s r WHERE r.coin_id = seen.coin_id AND r.d > seen.d AND r.p >= seen.p) AS recovery_date
    FROM seen WHERE (before IS NULL OR p >= before) AND next < p
), falls AS (
    SELECT k.*, t.d AS trough_date, t.p AS trough, max(t.d) OVER (PARTITION BY k.coin_id, k.peak_date) AS last_date,
           row_number() OVER (PARTITION BY k.coin_id, k.peak_date ORDER BY t.p, t.d) AS rn
    FROM peaks k JOIN s t ON t.coin_id = k.coin_id AND t.d > k.peak_date AND (k.recovery_date IS NULL OR t.d < k.recovery_date)
)
SELECT coin_id, peak_date, trough_date, recovery_date, 1 - CAST(trough AS DOUBLE) / CAST(peak AS DOUBLE) AS depth,
       CAST(coalesce(recovery_date, last_date) - peak_date AS INTEGER) AS days
FROM falls WHERE rn = 1 AND CAST(trough AS DECIMAL(30, 8)) * 5 <= CAST(peak AS DECIMAL(30, 8)) * 4
"""
