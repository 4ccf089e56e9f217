"""Per-coin time-series features over the daily price store.

All windows partition by coin and order by date; Spark plans them over one
exchange on ``coin_id`` (finer windows such as coin-month reuse it). A coin's
history is at most one row per day, so a window partition stays small even for
the busiest coin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.calendar import calendar_fields
from vellum.operators import series
from vellum.operators.profile import approx_quartiles, skew_report
from vellum.plans.prices import DAILY_STORE_SQL, FLAGSHIP, series_rows
from vellum.sources.tables import read_table

KEY, TIME = "coin_id", "price_date"


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day simple return on forward-filled prices."""
    s = series_rows(spark, data_dir)
    return series.returns(s, KEY, TIME, "price").select(KEY, TIME, "daily_return")


def market_context_features(spark: SparkSession, data_dir: str, dates: int = 30) -> DataFrame:
    """Each coin-day beside the market: its total value, the flagship's share, and how closely the coin follows the flagship.

    The correlation of daily returns covers the latest ``dates`` days on which both have one.
    """
    rows = series.returns(series_rows(spark, data_dir), KEY, TIME, "price")
    flagship = F.col(KEY) == FLAGSHIP
    market = rows.groupBy(TIME).agg(
        F.sum("market_cap").alias("market_cap_total"),
        F.max(F.when(flagship, F.col("market_cap"))).alias("_flagship_cap"),
        F.max(F.when(flagship, F.col("daily_return"))).alias("_flagship_return"),
    )
    both = F.col("daily_return").isNotNull() & F.col("_flagship_return").isNotNull()
    joined = rows.join(market, TIME).withColumn("_both", both)
    close = series.rolling_corr(joined, [KEY, "_both"], TIME, "daily_return", "_flagship_return", dates, out="_known")
    # A struct carries an undefined correlation forward too.
    latest = close.withColumn("_corr", F.when(F.col("_both"), F.struct(F.col("_known").alias("value"))))
    return latest.select(
        KEY, TIME, "market_cap_total", F.try_divide("_flagship_cap", "market_cap_total").alias("flagship_share"),
        series.forward_filled("_corr", KEY, TIME)["value"].alias("flagship_corr_30"),
    )


def fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices carried forward, volume filled both ways, rows still without price dropped."""
    s = series_rows(spark, data_dir)
    return series.fill_series(s, KEY, TIME, forward="price", both="volume").select(
        KEY, TIME, "price", "volume", "market_cap"
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving mean, sample deviation, min and max over the last 7 and 30 rows."""
    s = series_rows(spark, data_dir)
    out = series.rolling_stats(s, KEY, TIME, "price", (7, 30))
    return out.select(
        KEY, TIME, "ma_7", "std_7", "min_7", "max_7", "ma_30", "std_30", "min_30", "max_30"
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-row variance and slope, and the 7-step change of forward-filled prices."""
    s = series_rows(spark, data_dir)
    out = series.rolling_variance(s, KEY, TIME, "price", 8, out="var_8")
    out = series.trend_slope(out, KEY, TIME, "price", 8, out="slope_8")
    out = series.change_over(out, KEY, TIME, "price", 7, out="change_7")
    return out.select(KEY, TIME, "var_8", "slope_8", "change_7")


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row mean volume, today's ratio to it and its 7-row slope."""
    s = series_rows(spark, data_dir)
    out = series.volume_features(s, KEY, TIME, "volume", 7)
    return out.select(
        KEY,
        TIME,
        F.col("volume_ma_7"),
        F.col("volume_ratio"),
        F.col("volume_slope_7"),
    )


def lag_rows(spark: SparkSession, data_dir: str, lags: int = 7) -> DataFrame:
    """Priced rows with ``lag_1..lag_n`` and the next price as ``target``, complete rows only."""
    s = series_rows(spark, data_dir).filter(F.col("price").isNotNull())
    out = series.lag_features(s, KEY, TIME, "price", lags)
    return series.drop_incomplete(out, lags)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven lagged prices and the next price as forecast target."""
    return lag_rows(spark, data_dir).select(
        KEY, TIME, "price", *[f"lag_{k}" for k in range(1, 8)], "target"
    )


def holiday_flags(spark: SparkSession, data_dir: str, countries=("US", "CN")) -> DataFrame:
    """One row per holiday date with a 0/1 flag per country.

    Repeated calendar rows and dates with two names collapse here, so joining it
    never adds rows. The calendar is a few rows per country and year.
    """
    cal = read_table(spark, data_dir, "holiday_calendar").filter(F.col("country_code").isin(*countries))
    return cal.groupBy(F.col("holiday_date").alias(TIME)).agg(
        *[F.max(F.when(F.col("country_code") == c, 1).otherwise(0)).alias(f"is_holiday_{c.lower()}") for c in countries]
    )


def with_calendar(df: DataFrame, flags: DataFrame, countries=("US", "CN")) -> DataFrame:
    fields = calendar_fields(F.col(TIME))
    out = df.withColumns(fields).join(flags, TIME, "left")
    return out.fillna(0, subset=[f"is_holiday_{c.lower()}" for c in countries])


def calendar_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields and US and China holiday flags for every stored coin-day."""
    s = series_rows(spark, data_dir).select(KEY, TIME)
    out = with_calendar(s, holiday_flags(spark, data_dir))
    return out.select(
        KEY, TIME, "day_of_week", "is_weekend", "iso_week", "month", "quarter", "is_holiday_us", "is_holiday_cn"
    )


def rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's price scaled so that its first priced day is 100."""
    s = series_rows(spark, data_dir)
    return series.rebase(s, KEY, TIME, "price").select(KEY, TIME, "rebased")


def risk_months(spark: SparkSession, data_dir: str, high: float = 0.5, medium: float = 0.2) -> DataFrame:
    s = series_rows(spark, data_dir)
    r = series.returns(s, KEY, TIME, "price").withColumn("month", F.trunc(TIME, "month"))
    return series.risk_by_period(r, KEY, TIME, "daily_return", "month", high, medium)


def risk_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Medium or Low risk per coin-month by its worst two-day net drop."""
    return risk_months(spark, data_dir).select(KEY, "month", "risk_category", "days")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per coin under each of the three risk labels, zero-filled.

    Conditional sums per coin, then an unpivot to three rows: no join against a
    label list is needed for the zero rows.
    """
    months = risk_months(spark, data_dir)
    names = {lvl: lvl.lower().replace(" ", "_") for lvl in series.RISK_LEVELS}
    wide = months.groupBy(KEY).agg(
        *[F.sum(F.when(F.col("risk_category") == lvl, F.col("days")).otherwise(0)).alias(n) for lvl, n in names.items()]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(lvl).alias("risk_category"), F.col(n).cast("long").alias("days")) for lvl, n in names.items()])
    )
    return wide.select(KEY, stacked.alias("r")).select(KEY, "r.risk_category", "r.days")


#: Columns of the feature table by group. None of them looks ahead.
FEATURE_GROUPS = {
    "returns": ["daily_return"],
    "lags": [f"lag_{k}" for k in range(1, 8)],
    "trend": ["var_8", "slope_8", "change_7"],
    "volume": ["volume_ma_7", "volume_ratio", "volume_slope_7"],
    "statistics": [f"{name}_{n}" for n in (7, 30) for name in ("ma", "std", "min", "max")],
    "calendar": ["day_of_week", "is_weekend", "iso_week", "month", "quarter"],
    "holidays": ["is_holiday_us", "is_holiday_cn"],
}


def feature_columns(groups: Iterable[str]) -> list[str]:
    return [c for g in groups for c in FEATURE_GROUPS[g]]


#: No feature of a day looks back over more rows than this.
LOOK_BACK = 30


def recent_rows(rows: DataFrame) -> DataFrame:
    """The end of each coin's series: all that the features of its newest priced day are made of."""
    newest = Window.partitionBy(KEY).orderBy(F.col(TIME).desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Each priced day is a row, so this many priced days before the newest one are at least as many rows.
    return rows.withColumn("_priced", F.count("price").over(newest)).filter(F.col("_priced") <= LOOK_BACK + 2).drop("_priced")


def feature_table(spark: SparkSession, data_dir: str, part: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Every coin-day with the columns of all feature groups, its month's risk label and the next price as ``target``.

    All windows run over one exchange on ``coin_id``. Spark leaves out those whose columns are not selected.
    ``part`` may choose the rows of the series to work on.
    """
    out = series.returns(part(series_rows(spark, data_dir)), KEY, TIME, "price")
    out = series.risk_label(out.withColumn("_month", F.trunc(TIME, "month")), KEY, TIME, "daily_return", "_month")
    out = series.rolling_variance(out, KEY, TIME, "price", 8, out="var_8")
    out = series.trend_slope(out, KEY, TIME, "price", 8, out="slope_8")
    out = series.change_over(out, KEY, TIME, "price", 7, out="change_7")
    out = series.volume_features(out, KEY, TIME, "volume", 7)
    out = series.rolling_stats(out, KEY, TIME, "price", (7, 30))
    # Lags and target skip days without a price.
    out = series.lag_features(out.withColumn("_priced", F.col("price").isNotNull()), [KEY, "_priced"], TIME, "price", 7)
    return with_calendar(out.drop("_month", "_priced"), holiday_flags(spark, data_dir))


def series_features(spark: SparkSession, data_dir: str, groups: Iterable[str] = tuple(FEATURE_GROUPS)) -> DataFrame:
    """The feature table per coin-day: the series, the risk label of the month, and the chosen feature groups."""
    return feature_table(spark, data_dir).select(KEY, TIME, "price", "volume", "market_cap", "risk_category", *feature_columns(groups))


def forecast_rows(spark: SparkSession, data_dir: str, groups: Iterable[str]) -> DataFrame:
    """``price``, the chosen feature groups and the next price as ``target``, for coin-days that have them all."""
    return feature_table(spark, data_dir).select(KEY, TIME, "price", *feature_columns(groups), "target").dropna()


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength, moving-average convergence and Bollinger bands of each coin's priced days."""
    rows = series_rows(spark, data_dir).select(KEY, TIME, "price").filter("price is not null")
    middle = series.guarded(F.avg("price"), "price", KEY, TIME, 20)
    width = 2 * series.guarded(F.stddev_pop("price"), "price", KEY, TIME, 20)
    banded = rows.select("*", middle.alias("band_mid"), (middle + width).alias("band_upper"), (middle - width).alias("band_lower"))
    return series.momentum(banded, KEY, TIME, "price").select(
        KEY, TIME, "rsi_14", "macd", "macd_signal", "band_mid", "band_upper", "band_lower"
    )


def price_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of price, volume and market cap, flagged above 1."""
    s = series_rows(spark, data_dir)
    return skew_report(s, ["price", "volume", "market_cap"], 1.0)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-coin price quartiles with an exact count, one sketch per coin."""
    s = series_rows(spark, data_dir)
    return approx_quartiles(s, KEY, "price", accuracy=10000)


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

# The series with forward-filled price (pf), shared by several statements below.
SERIES_SQL = DAILY_STORE_SQL + """
, s AS (
    SELECT coin_id, price_date, CAST(price_usd AS DOUBLE) AS price, volume_usd AS volume, market_cap_usd AS market_cap
    FROM daily
), f AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY price_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf
    FROM s
)
"""

DAILY_RETURNS_SQL = SERIES_SQL + """
SELECT coin_id, price_date,
       pf / NULLIF(lag(pf) OVER (PARTITION BY coin_id ORDER BY price_date), 0) - 1 AS daily_return
FROM f
"""

TECHNICAL_INDICATORS_SQL = SERIES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, n AS (
    SELECT coin_id, price_date, price, row_number() OVER w AS i, price - lag(price) OVER w AS change,
           CASE WHEN count(*) OVER b = 20 THEN avg(price) OVER b END AS mid,
           CASE WHEN count(*) OVER b = 20 THEN 2 * stddev_pop(price) OVER b END AS width
    FROM s WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY coin_id ORDER BY price_date), b AS (PARTITION BY coin_id ORDER BY price_date ROWS 19 PRECEDING)
), seed AS (
    SELECT coin_id, avg(greatest(change, 0)) AS up, avg(greatest(-change, 0)) AS down FROM n WHERE i BETWEEN 2 AND 15 GROUP BY coin_id
), walk AS (
    SELECT coin_id, i, price AS fast, price AS slow, CAST(0 AS DOUBLE) AS signal, CAST(NULL AS DOUBLE) AS up, CAST(NULL AS DOUBLE) AS down
    FROM n WHERE i = 1
    UNION ALL
    SELECT n.coin_id, n.i, fast + (price - fast) * 2 / 13, slow + (price - slow) * 2 / 27,
           signal + (fast + (price - fast) * 2 / 13 - slow - (price - slow) * 2 / 27 - signal) * 2 / 10,
           CASE WHEN n.i = 15 THEN seed.up ELSE (13 * walk.up + greatest(change, 0)) / 14 END,
           CASE WHEN n.i = 15 THEN seed.down ELSE (13 * walk.down + greatest(-change, 0)) / 14 END
    FROM walk JOIN n ON n.coin_id = walk.coin_id AND n.i = walk.i + 1 JOIN seed ON seed.coin_id = n.coin_id
)
SELECT coin_id, price_date, 100 * up / NULLIF(up + down, 0) AS rsi_14, fast - slow AS macd, signal AS macd_signal,
       mid AS band_mid, mid + width AS band_upper, mid - width AS band_lower
FROM n JOIN walk USING (coin_id, i)
"""

MARKET_CONTEXT_FEATURES_SQL = SERIES_SQL + """
, r AS (
    SELECT coin_id, price_date, market_cap,
           pf / NULLIF(lag(pf) OVER (PARTITION BY coin_id ORDER BY price_date), 0) - 1 AS ret
    FROM f
), market AS (
    SELECT price_date, sum(market_cap) AS total, max(market_cap) FILTER (coin_id = 'aurelian-coin') AS cap,
           max(ret) FILTER (coin_id = 'aurelian-coin') AS flagship
    FROM r GROUP BY price_date
), known AS (
    SELECT r.coin_id, r.price_date,
           CASE WHEN count(*) OVER w = 30 AND min(ret) OVER w < max(ret) OVER w AND min(flagship) OVER w < max(flagship) OVER w
                THEN corr(ret, flagship) OVER w END AS follows
    FROM r JOIN market USING (price_date)
    WHERE ret IS NOT NULL AND flagship IS NOT NULL
    WINDOW w AS (PARTITION BY r.coin_id ORDER BY r.price_date ROWS 29 PRECEDING)
)
SELECT r.coin_id, r.price_date, total AS market_cap_total, cap / NULLIF(total, 0) AS flagship_share, follows AS flagship_corr_30
FROM r JOIN market m ON m.price_date = r.price_date
ASOF LEFT JOIN known k ON k.coin_id = r.coin_id AND k.price_date <= r.price_date
"""

FILL_SERIES_SQL = SERIES_SQL + """
, g AS (
    SELECT coin_id, price_date, pf AS price,
           coalesce(last_value(volume IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY price_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(volume IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY price_date
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS volume,
           market_cap
    FROM f
)
SELECT * FROM g WHERE price IS NOT NULL
"""

ROLLING_PRICE_STATS_SQL = SERIES_SQL + """
SELECT coin_id, price_date,
       CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS ma_7,
       CASE WHEN count(price) OVER w7 = 7 THEN stddev_samp(price) OVER w7 END AS std_7,
       CASE WHEN count(price) OVER w7 = 7 THEN min(price) OVER w7 END AS min_7,
       CASE WHEN count(price) OVER w7 = 7 THEN max(price) OVER w7 END AS max_7,
       CASE WHEN count(price) OVER w30 = 30 THEN avg(price) OVER w30 END AS ma_30,
       CASE WHEN count(price) OVER w30 = 30 THEN stddev_samp(price) OVER w30 END AS std_30,
       CASE WHEN count(price) OVER w30 = 30 THEN min(price) OVER w30 END AS min_30,
       CASE WHEN count(price) OVER w30 = 30 THEN max(price) OVER w30 END AS max_30
FROM s
WINDOW w7 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

TREND_FEATURES_SQL = SERIES_SQL + """
, p AS (SELECT *, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY price_date) AS DOUBLE) AS pos FROM f)
SELECT coin_id, price_date,
       CASE WHEN count(price) OVER w8 = 8 THEN var_samp(price) OVER w8 END AS var_8,
       CASE WHEN count(price) OVER w8 = 8 THEN regr_slope(price, pos) OVER w8 END AS slope_8,
       pf / NULLIF(lag(pf, 7) OVER (PARTITION BY coin_id ORDER BY price_date), 0) - 1 AS change_7
FROM p
WINDOW w8 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
"""

VOLUME_FEATURES_SQL = SERIES_SQL + """
, p AS (SELECT *, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY price_date) AS DOUBLE) AS pos FROM s),
m AS (
    SELECT coin_id, price_date, volume,
           CASE WHEN count(volume) OVER w7 = 7 THEN avg(volume) OVER w7 END AS volume_ma_7,
           CASE WHEN count(volume) OVER w7 = 7 THEN regr_slope(volume, pos) OVER w7 END AS volume_slope_7
    FROM p
    WINDOW w7 AS (PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT coin_id, price_date, volume_ma_7, volume / NULLIF(volume_ma_7, 0) AS volume_ratio, volume_slope_7 FROM m
"""

LAG_ROWS_SQL = SERIES_SQL + """
, l AS (
    SELECT coin_id, price_date, price,
           lag(price, 1) OVER w AS lag_1, lag(price, 2) OVER w AS lag_2, lag(price, 3) OVER w AS lag_3,
           lag(price, 4) OVER w AS lag_4, lag(price, 5) OVER w AS lag_5, lag(price, 6) OVER w AS lag_6,
           lag(price, 7) OVER w AS lag_7, lead(price, 1) OVER w AS target
    FROM s WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), lagged AS (
    SELECT * FROM l
    WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL
      AND lag_5 IS NOT NULL AND lag_6 IS NOT NULL AND lag_7 IS NOT NULL AND target IS NOT NULL
)
"""

LAG_FEATURES_SQL = LAG_ROWS_SQL + """
SELECT * FROM lagged
"""

CALENDAR_HOLIDAY_FEATURES_SQL = SERIES_SQL + """
SELECT coin_id, price_date,
       CAST(isodow(price_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(price_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(weekofyear(price_date) AS INTEGER) AS iso_week,
       CAST(month(price_date) AS INTEGER) AS month,
       CAST(quarter(price_date) AS INTEGER) AS quarter,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.country_code = 'US' AND h.holiday_date = s.price_date)
            THEN 1 ELSE 0 END AS is_holiday_us,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.country_code = 'CN' AND h.holiday_date = s.price_date)
            THEN 1 ELSE 0 END AS is_holiday_cn
FROM s
"""

REBASED_PRICES_SQL = SERIES_SQL + """
SELECT coin_id, price_date,
       price / NULLIF(first_value(price IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY price_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) * 100 AS rebased
FROM s
"""

RISK_MONTHS_SQL = SERIES_SQL + """
, r AS (
    SELECT coin_id, price_date, CAST(date_trunc('month', price_date) AS DATE) AS month,
           pf / NULLIF(lag(pf) OVER (PARTITION BY coin_id ORDER BY price_date), 0) - 1 AS ret
    FROM f
), d AS (
    SELECT *, 1 - (1 + ret) * (1 + lead(ret) OVER (PARTITION BY coin_id, month ORDER BY price_date)) AS drop_
    FROM r
), months AS (
    SELECT coin_id, month,
           CASE WHEN max(drop_) >= 0.5 THEN 'High Risk' WHEN max(drop_) >= 0.2 THEN 'Medium Risk' ELSE 'Low Risk' END
               AS risk_category,
           count(*) AS days
    FROM d GROUP BY coin_id, month
)
"""

RISK_CATEGORIES_SQL = RISK_MONTHS_SQL + """
SELECT coin_id, month, risk_category, days FROM months
"""

RISK_DISTRIBUTION_SQL = RISK_MONTHS_SQL + """
, labels AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) t(risk_category)),
coins AS (SELECT DISTINCT coin_id FROM months)
SELECT c.coin_id, l.risk_category, CAST(coalesce(sum(m.days), 0) AS BIGINT) AS days
FROM coins c CROSS JOIN labels l
LEFT JOIN months m ON m.coin_id = c.coin_id AND m.risk_category = l.risk_category
GROUP BY c.coin_id, l.risk_category
"""

PRICE_SKEW_REPORT_SQL = SERIES_SQL + """
, long AS (
    SELECT 'price' AS column_name, price AS v FROM s
    UNION ALL SELECT 'volume', volume FROM s
    UNION ALL SELECT 'market_cap', market_cap FROM s
), m AS (SELECT column_name, avg(v) AS mu FROM long GROUP BY column_name),
mom AS (
    SELECT l.column_name, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3
    FROM long l JOIN m USING (column_name) WHERE v IS NOT NULL GROUP BY l.column_name
), sk AS (SELECT column_name, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness FROM mom)
SELECT column_name, skewness, abs(skewness) AS abs_skewness, coalesce(abs(skewness) > 1.0, false) AS needs_log FROM sk
"""


def risk_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a coin's monthly risk label moves from one level to another.

    Consecutive months of a coin (by month, gaps allowed) form a transition
    ``(from_risk, to_risk)``; counts are summed over coins, all nine pairs listed.
    The window runs over one row per coin-month.
    """
    from pyspark.sql import Window

    months = risk_months(spark, data_dir)
    prev = F.lag("risk_category").over(Window.partitionBy(KEY).orderBy("month"))
    moves = months.select(prev.alias("from_risk"), F.col("risk_category").alias("to_risk")).filter(
        F.col("from_risk").isNotNull()
    )
    levels = series.RISK_LEVELS
    aggs = [
        F.count_if((F.col("from_risk") == a) & (F.col("to_risk") == b)).alias(f"c{i}{j}")
        for i, a in enumerate(levels)
        for j, b in enumerate(levels)
    ]
    cells = [
        F.struct(F.lit(a).alias("from_risk"), F.lit(b).alias("to_risk"), F.col(f"c{i}{j}").alias("transitions"))
        for i, a in enumerate(levels)
        for j, b in enumerate(levels)
    ]
    return moves.agg(*aggs).select(F.explode(F.array(*cells)).alias("r")).select("r.*")


RISK_TRANSITION_COUNTS_SQL = RISK_MONTHS_SQL + """
, moves AS (
    SELECT lag(risk_category) OVER (PARTITION BY coin_id ORDER BY month) AS from_risk, risk_category AS to_risk
    FROM months
), levels AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) t(l))
SELECT a.l AS from_risk, b.l AS to_risk,
       (SELECT count(*) FROM moves WHERE from_risk = a.l AND to_risk = b.l) AS transitions
FROM levels a CROSS JOIN levels b
"""
