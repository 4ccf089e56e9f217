"""Landed price documents, the daily store and its monthly roll-up.

The store is built from the ``coin_snapshots`` table by ``PriceStore.upsert``
under the session's shared checkpoint folder and kept up to date with it, so every
job in this module shares one parse of the documents.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.calendar import iso_timestamp, snapshot_file_name
from vellum.operators import relational as R
from vellum.operators import series
from vellum.operators.profile import constraint_violations
from vellum.session import checkpoint_root, source_fingerprint
from vellum.sources.landed_files import ChangedLandingError
from vellum.sources.price_store import PriceStore
from vellum.sources.snapshots import key_from_path, parse_landed
from vellum.sources.tables import read_table
from vellum.sources.versioned import ConcurrentWriteError

SNAPSHOTS = "coin_snapshots"
FLAGSHIP = "aurelian-coin"
_BUILD_LOCK = threading.RLock()
# Folder layout version of the derived tables; a new layout never reads older folders.
LAYOUT = "layout11"


def snapshots_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{SNAPSHOTS}.parquet"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def store_root(spark: SparkSession, data_dir: str, kind: str = "price_store") -> str:
    return f"{checkpoint_root(spark)}/vellum/{LAYOUT}/{kind}/{source_fingerprint(spark, snapshots_path(data_dir))}"


def lasting_root(spark: SparkSession, data_dir: str, kind: str) -> str:
    """The folder of a store that outlives changes of its landing table."""
    name = hashlib.sha1(snapshots_path(data_dir).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/vellum/{LAYOUT}/{kind}/{name}"


def up_to_date(root: str, refresh: Callable[[str], Any]) -> Any:
    """The store that ``refresh`` brings up to date below ``root``.

    Rows of a landed file that was changed or removed cannot be told apart in a store, so then
    a new one is built from all files.
    """
    build = 0
    while True:
        try:
            return refresh(f"{root}/build={build}")
        except ChangedLandingError:
            build += 1


def price_store(spark: SparkSession, data_dir: str) -> PriceStore:
    """The daily store of every landed document of ``data_dir``; only files that landed since the last call are merged."""
    landing = snapshots_path(data_dir)

    def refresh(root: str) -> PriceStore:
        store = PriceStore(spark, root)
        try:
            store.ingest(landing)
        except ConcurrentWriteError:
            # Another process merged the same files first; what it left is merged here.
            store.ingest(landing)
        return store

    with _BUILD_LOCK:
        return up_to_date(lasting_root(spark, data_dir, "price_store"), refresh)


DAILY_COLUMNS = [
    "coin_id",
    "price_date",
    "price_usd",
    "volume_usd",
    "market_cap_usd",
    "raw_json",
    "created_at",
    "updated_at",
]


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows with the housekeeping ``month`` column for pruning."""
    return price_store(spark, data_dir).daily()


def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series: ``coin_id, price_date, price, volume, market_cap`` as doubles."""
    return daily(spark, data_dir).select(
        "coin_id",
        "price_date",
        F.col("price_usd").cast("double").alias("price"),
        F.col("volume_usd").alias("volume"),
        F.col("market_cap_usd").alias("market_cap"),
    )


# -- ingest ------------------------------------------------------------------------------


def ingest_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed document into the daily store and return its rows.

    File names give coin and date; invalid JSON is quarantined; per coin and date
    the valid document landed last wins (ties: larger batch id).
    """
    store = price_store(spark, data_dir)
    return store.with_documents(store.daily()).select(*DAILY_COLUMNS)


def refresh_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly roll-up kept current by each upsert."""
    return price_store(spark, data_dir).rollup().drop("period")


def ingest_range(spark: SparkSession, landed_rows: DataFrame, root: str, start: dt.date, end: dt.date) -> PriceStore:
    """Upsert the documents whose file-name date lies in ``[start, end]`` into the store at ``root``."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    _, date = key_from_path(F.col("path"))
    store = PriceStore(spark, root)
    store.upsert(landed_rows.filter(date.between(F.lit(start), F.lit(end))))
    return store


RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 6, 30)


def ingest_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill run for the first half of 2024 into a store of its own."""
    root = f"{store_root(spark, data_dir, 'price_range')}/{RANGE_START}_{RANGE_END}"
    store = PriceStore(spark, root)
    with _BUILD_LOCK:
        if not store.is_built():
            ingest_range(spark, landed(spark, data_dir), root, RANGE_START, RANGE_END)
    return store.daily().select("coin_id", "price_date", "price_usd", "volume_usd", "market_cap_usd")


# -- landing-area reports ------------------------------------------------------------------


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many delivered files show each defect, before anything is stored.

    Three aggregates, no sort: defect flags in one pass, repeated deliveries as
    group sizes per ``(path, landed_at, content digest)``, and corrections as
    valid rows outside each key's first batch (from per key-and-batch counts).
    """
    parsed = parse_landed(landed(spark, data_dir))
    ok = ~F.col("invalid_json")
    flags = {
        "invalid_json": F.col("invalid_json"),
        "no_market_data": ok & ~F.col("has_market_data"),
        "price_missing": ok & ~F.col("price_present"),
        "price_not_numeric": ok & F.col("price_present") & ~F.col("price_numeric"),
        "volume_missing": ok & ~F.col("volume_numeric"),
    }
    counts = parsed.agg(*[F.count_if(c).alias(k) for k, c in flags.items()])
    defects = counts.unpivot([], list(flags), "issue", "files")

    # Identical content is recognised by a SHA-256 digest, so the shuffle moves
    # 32 bytes per delivery instead of the document.
    repeated = (
        parsed.groupBy("path", "landed_at", F.sha2(F.col("raw_json"), 256).alias("_digest"))
        .count()
        .agg(F.sum(F.col("count") - 1).alias("files"))
        .select(F.lit("repeated_delivery").alias("issue"), F.coalesce("files", F.lit(0)).cast("long").alias("files"))
    )
    per_batch = parsed.filter("valid").groupBy("coin_id", "price_date", "batch_id").count()
    corrections = (
        per_batch.groupBy("coin_id", "price_date")
        .agg((F.sum("count") - F.min_by("count", "batch_id")).alias("later"))
        .agg(F.sum("later").alias("files"))
        .select(F.lit("correction").alias("issue"), F.coalesce("files", F.lit(0)).cast("long").alias("files"))
    )
    return defects.unionByName(repeated).unionByName(corrections)


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-days inside each coin's landed date range with no landed file of that name."""
    coin, date = key_from_path(F.col("path"))
    files = landed(spark, data_dir).select(coin.alias("coin_id"), date.alias("d")).filter(
        F.col("coin_id").isNotNull() & F.col("d").isNotNull()
    ).distinct()
    ranges = files.groupBy("coin_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    expected = ranges.select("coin_id", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    missing = expected.join(files, (expected.coin_id == files.coin_id) & (expected.missing_date == files.d), "left_anti")
    return missing.select(
        "coin_id",
        "missing_date",
        snapshot_file_name(F.col("coin_id"), F.col("missing_date")).alias("expected_file"),
    )


# -- store reads ---------------------------------------------------------------------------------


def load_series(
    store: PriceStore,
    keys: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    days: int | None = 30,
) -> DataFrame:
    """Daily series ``coin_id, price_date, price, volume, market_cap`` from the store.

    Modes: with ``start`` and/or ``end`` the inclusive date range; otherwise, with
    ``days``, rows with ``price_date >= M - days`` where ``M`` is the newest date of
    the whole store (so ``days=30`` spans 31 dates); with neither, everything.
    ``keys`` restricts coins. Bounds prune month partitions before the scan.
    """
    rows = store.daily()
    if start is not None or end is not None:
        if start is not None:
            rows = rows.filter((F.col("month") >= F.lit(start.replace(day=1))) & (F.col("price_date") >= F.lit(start)))
        if end is not None:
            rows = rows.filter((F.col("month") <= F.lit(end)) & (F.col("price_date") <= F.lit(end)))
    elif days is not None:
        months = store.months()
        if not months:
            rows = rows.limit(0)
        else:
            # The newest date lies in the newest month partition; read only that one.
            newest = store.daily_table.read([months[-1]]).agg(F.max("price_date")).first()[0]
            lo = newest - dt.timedelta(days=days)
            rows = rows.filter((F.col("month") >= F.lit(lo.replace(day=1))) & (F.col("price_date") >= F.lit(lo)))
    if keys is not None:
        rows = rows.filter(F.col("coin_id").isin(*keys))
    return rows.select(
        "coin_id",
        "price_date",
        F.col("price_usd").cast("double").alias("price"),
        F.col("volume_usd").alias("volume"),
        F.col("market_cap_usd").alias("market_cap"),
    )


def load_recent_series(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The last ``days`` days of every coin, anchored at the store's newest date."""
    return load_series(price_store(spark, data_dir), days=days)


def quarantined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents that yielded no daily row, with path, batch, landing time and reason."""
    return price_store(spark, data_dir).quarantine().select("path", "batch_id", "landed_at", "reason")


def latest_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap on each coin's newest stored day; NULL kept, no fallback to older days."""
    latest = R.latest_per_key(daily(spark, data_dir), ["coin_id"], "price_date", ["market_cap_usd"])
    return latest.select("coin_id", F.col("latest_price_date").alias("latest_date"), "market_cap_usd")


def drop_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day falls followed by a rise per coin, mean rebound and latest market cap."""
    d = daily(spark, data_dir).select("coin_id", "price_date", "price_usd", "market_cap_usd")
    # The newest row's market cap (NULL kept) from a whole-partition window over all
    # rows, before NULL prices are dropped: one scan and one exchange on coin_id.
    whole = Window.partitionBy("coin_id").orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    d = d.withColumn("market_cap_usd", F.last("market_cap_usd").over(whole))
    events = series.drop_recovery(d, "coin_id", "price_date", "price_usd", carry=["market_cap_usd"])
    return events.select("coin_id", "drop_events", "avg_rebound_pct", "market_cap_usd")


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, extremes and priced days per coin and month, newest month first."""
    d = daily(spark, data_dir).filter(F.col("price_usd").isNotNull())
    return (
        d.groupBy("coin_id", F.col("month"))
        .agg(
            F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.count(F.lit(1)).alias("days"),
        )
        .orderBy(F.col("month").desc(), "coin_id")
    )


def flagship_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices of the flagship coin in Q1 2024 with their month's roll-up."""
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    store = price_store(spark, data_dir)
    days = store.daily().filter(
        (F.col("month").between(F.lit(lo), F.lit(hi)))
        & (F.col("coin_id") == FLAGSHIP)
        & F.col("price_date").between(F.lit(lo), F.lit(hi))
    )
    months = store.rollup().filter(
        F.col("year").between(lo.year, hi.year) & F.col("period").between(F.lit(lo), F.lit(hi)) & (F.col("coin_id") == FLAGSHIP)
    )
    return (
        days.join(months, (days.coin_id == months.coin_id) & (days.month == months.period), "left")
        .select(
            "price_date",
            "price_usd",
            F.col("avg_price").alias("month_avg_price"),
            F.col("num_records").alias("month_records"),
        )
        .orderBy("price_date")
    )


def daily_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily row as a JSON record with ISO dates."""
    d = daily(spark, data_dir)
    record = F.to_json(
        F.struct(
            F.col("coin_id"),
            F.date_format("price_date", "yyyy-MM-dd").alias("date"),
            F.col("price_usd"),
            iso_timestamp(F.col("created_at")).alias("created_at"),
            iso_timestamp(F.col("updated_at")).alias("updated_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    return d.select("coin_id", "price_date", record.alias("record"))


def daily_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the uniqueness, presence and range rules of the two stored tables."""
    store = price_store(spark, data_dir)
    d = constraint_violations(
        store.with_documents(store.daily()),
        unique={"daily_unique_key": ["coin_id", "price_date"]},
        not_null={"daily_not_null": ["coin_id", "price_date", "raw_json"]},
    )
    r = constraint_violations(
        store.rollup(),
        unique={"rollup_unique_key": ["coin_id", "year", "month"]},
        checks={"rollup_month_range": ~F.col("month").between(1, 12)},
        not_null={"rollup_not_null": ["coin_id", "year", "month"]},
    )
    return d.unionByName(r)


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the winning document of every coin-day as a date-partitioned dataset and read it back."""
    from vellum.sources.export import SnapshotExport

    export = SnapshotExport(spark, f"{store_root(spark, data_dir, 'snapshot_export')}")
    with _BUILD_LOCK:
        if export.is_empty():
            store = price_store(spark, data_dir)
            export.write(store.with_documents(store.daily()).select("coin_id", "price_date", "raw_json"))
    return export.read()


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily store as built by the incremental stream over the landing table.

    The stream and its checkpoint outlive changes of the landing table: running it again resumes
    where it stopped, and only files that landed since are read.
    """
    from vellum.streaming.ingest import run_ingest

    landing = snapshots_path(data_dir)
    with _BUILD_LOCK:
        store = up_to_date(
            lasting_root(spark, data_dir, "price_stream"),
            lambda root: run_ingest(spark, landing, f"{root}/store", f"{root}/checkpoint", files_per_trigger=200),
        )
    return store.daily().select("coin_id", "price_date", "price_usd", "volume_usd", "market_cap_usd")


def stream_crash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of a fifth or more within two rows, as they were known after each landing batch.

    The watching stream outlives changes of the landing table; only files that landed since are read.
    """
    from vellum.streaming.crash_alerts import warnings, watch_crashes

    landing = snapshots_path(data_dir)
    with _BUILD_LOCK:
        return warnings(up_to_date(lasting_root(spark, data_dir, "crash_alerts"), lambda root: watch_crashes(spark, landing, root)))


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

# The daily store: file-name parsing, valid JSON only, latest landing wins.
DAILY_STORE_SQL = r"""
WITH named AS (
    SELECT path, batch_id, landed_at, content,
           regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS stem
    FROM coin_snapshots
), keyed AS (
    SELECT *,
           NULLIF(regexp_extract(stem, '^(.*)_([^_]*)$', 1), '') AS coin_id,
           CAST(try_strptime(regexp_extract(stem, '^(.*)_([^_]*)$', 2), '%d-%m-%Y') AS DATE) AS price_date
    FROM named
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY coin_id, price_date ORDER BY landed_at DESC, batch_id DESC) AS rn,
           min(landed_at) OVER (PARTITION BY coin_id, price_date) AS first_landed
    FROM keyed
    WHERE json_valid(content) AND coin_id IS NOT NULL AND price_date IS NOT NULL
), daily AS (
    SELECT coin_id, price_date,
           CASE WHEN json_type(content, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.current_price.usd') AS DECIMAL(20, 8)) END AS price_usd,
           CASE WHEN json_type(content, '$.market_data.total_volume.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume_usd,
           CASE WHEN json_type(content, '$.market_data.market_cap.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(content, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_cap_usd,
           content AS raw_json,
           first_landed AS created_at,
           landed_at AS updated_at
    FROM ranked
    WHERE rn = 1
)
"""

INGEST_PRICE_SNAPSHOTS_SQL = DAILY_STORE_SQL + """
SELECT coin_id, price_date, price_usd, volume_usd, market_cap_usd, raw_json, created_at, updated_at FROM daily
"""

STREAM_PRICE_INGEST_SQL = DAILY_STORE_SQL + """
SELECT coin_id, price_date, price_usd, volume_usd, market_cap_usd FROM daily
"""

INGEST_PRICE_RANGE_SQL = DAILY_STORE_SQL + """
SELECT coin_id, price_date, price_usd, volume_usd, market_cap_usd FROM daily
WHERE price_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

MONTHLY_ROLLUP_SQL = DAILY_STORE_SQL + """
SELECT coin_id,
       CAST(year(price_date) AS INTEGER) AS year,
       CAST(month(price_date) AS INTEGER) AS month,
       max(price_usd) AS max_price,
       min(price_usd) AS min_price,
       CAST(round(CAST(sum(price_usd) AS DECIMAL(38, 8)) / NULLIF(count(price_usd), 0), 8) AS DECIMAL(20, 8)) AS avg_price,
       CAST(count(price_usd) AS INTEGER) AS num_records
FROM daily
GROUP BY ALL
"""

LATEST_MARKET_CAP_SQL = DAILY_STORE_SQL + """
SELECT coin_id, max(price_date) AS latest_date, arg_max_null(market_cap_usd, price_date) AS market_cap_usd
FROM daily GROUP BY coin_id
"""

DROP_RECOVERY_SQL = DAILY_STORE_SQL + """
, priced AS (
    SELECT coin_id, price_date, price_usd AS p,
           lag(price_usd, 1) OVER w AS p1, lag(price_usd, 2) OVER w AS p2, lag(price_usd, 3) OVER w AS p3,
           lead(price_usd, 1) OVER w AS pn
    FROM daily WHERE price_usd IS NOT NULL
    WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
), events AS (
    SELECT coin_id, CAST(pn - p AS DOUBLE) / CAST(p AS DOUBLE) * 100 AS rebound
    FROM priced WHERE p < p1 AND p1 < p2 AND p2 < p3 AND pn > p
), caps AS (
    SELECT coin_id, arg_max_null(market_cap_usd, price_date) AS market_cap_usd FROM daily GROUP BY coin_id
)
SELECT e.coin_id, count(*) AS drop_events, round(avg(rebound), 2) AS avg_rebound_pct, c.market_cap_usd
FROM events e LEFT JOIN caps c USING (coin_id)
GROUP BY e.coin_id, c.market_cap_usd
"""

MONTHLY_PRICE_STATS_SQL = DAILY_STORE_SQL + """
SELECT coin_id, CAST(date_trunc('month', price_date) AS DATE) AS month,
       avg(CAST(price_usd AS DOUBLE)) AS avg_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
       count(*) AS days
FROM daily WHERE price_usd IS NOT NULL
GROUP BY ALL
"""

LOAD_RECENT_SERIES_SQL = DAILY_STORE_SQL + """
SELECT coin_id, price_date, CAST(price_usd AS DOUBLE) AS price, volume_usd AS volume, market_cap_usd AS market_cap
FROM daily
WHERE price_date >= (SELECT max(price_date) FROM daily) - INTERVAL 30 DAY
"""

FLAGSHIP_PRICE_HISTORY_SQL = DAILY_STORE_SQL + """
, m AS (
    SELECT year(price_date) AS y, month(price_date) AS mo,
           CAST(round(CAST(sum(price_usd) AS DECIMAL(38, 8)) / NULLIF(count(price_usd), 0), 8) AS DECIMAL(20, 8)) AS month_avg_price,
           CAST(count(price_usd) AS INTEGER) AS month_records
    FROM daily WHERE coin_id = 'aurelian-coin' GROUP BY ALL
)
SELECT d.price_date, d.price_usd, m.month_avg_price, m.month_records
FROM daily d JOIN m ON year(d.price_date) = m.y AND month(d.price_date) = m.mo
WHERE d.coin_id = 'aurelian-coin' AND d.price_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
ORDER BY d.price_date
"""

MISSING_SNAPSHOT_DAYS_SQL = r"""
WITH files AS (
    SELECT DISTINCT
           NULLIF(regexp_extract(stem, '^(.*)_([^_]*)$', 1), '') AS coin_id,
           CAST(try_strptime(regexp_extract(stem, '^(.*)_([^_]*)$', 2), '%d-%m-%Y') AS DATE) AS d
    FROM (SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS stem FROM coin_snapshots)
), ok AS (SELECT * FROM files WHERE coin_id IS NOT NULL AND d IS NOT NULL),
ranges AS (SELECT coin_id, min(d) AS lo, max(d) AS hi FROM ok GROUP BY coin_id),
expected AS (
    SELECT coin_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM ranges
)
SELECT e.coin_id, e.missing_date, e.coin_id || '_' || strftime(e.missing_date, '%d-%m-%Y') || '.json' AS expected_file
FROM expected e ANTI JOIN ok o ON e.coin_id = o.coin_id AND e.missing_date = o.d
"""

DAILY_STORE_CONSTRAINTS_SQL = DAILY_STORE_SQL + """
SELECT 'daily_unique_key' AS rule, CAST(count(*) - count(DISTINCT (coin_id, price_date)) AS BIGINT) AS violations FROM daily
UNION ALL SELECT 'daily_not_null', CAST(count(*) FILTER (WHERE coin_id IS NULL OR price_date IS NULL OR raw_json IS NULL) AS BIGINT) FROM daily
UNION ALL SELECT 'rollup_unique_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'rollup_month_range', CAST(0 AS BIGINT)
UNION ALL SELECT 'rollup_not_null', CAST(0 AS BIGINT)
"""

SNAPSHOT_QUALITY_REPORT_SQL = r"""
WITH named AS (
    SELECT path, batch_id, landed_at, content, json_valid(content) AS ok,
           regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS stem
    FROM coin_snapshots
), keyed AS (
    SELECT *,
           NULLIF(regexp_extract(stem, '^(.*)_([^_]*)$', 1), '') AS coin_id,
           CAST(try_strptime(regexp_extract(stem, '^(.*)_([^_]*)$', 2), '%d-%m-%Y') AS DATE) AS price_date,
           CASE WHEN ok THEN json_type(content, '$.market_data') END AS md,
           CASE WHEN ok THEN json_type(content, '$.market_data.current_price.usd') END AS pt,
           CASE WHEN ok THEN json_type(content, '$.market_data.total_volume.usd') END AS vt
    FROM named
), valid AS (
    SELECT *, min(batch_id) OVER (PARTITION BY coin_id, price_date) AS first_batch
    FROM keyed WHERE ok AND coin_id IS NOT NULL AND price_date IS NOT NULL
)
SELECT 'invalid_json' AS issue, count(*) FILTER (WHERE NOT ok) AS files FROM keyed
UNION ALL SELECT 'no_market_data', count(*) FILTER (WHERE ok AND md IS DISTINCT FROM 'OBJECT') FROM keyed
UNION ALL SELECT 'price_missing', count(*) FILTER (WHERE ok AND (pt IS NULL OR pt = 'NULL')) FROM keyed
UNION ALL SELECT 'price_not_numeric',
    count(*) FILTER (WHERE ok AND pt IS NOT NULL AND pt <> 'NULL' AND pt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM keyed
UNION ALL SELECT 'volume_missing',
    count(*) FILTER (WHERE ok AND (vt IS NULL OR vt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))) FROM keyed
UNION ALL SELECT 'repeated_delivery',
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT path, landed_at, content FROM coin_snapshots)) AS BIGINT)
    FROM coin_snapshots
UNION ALL SELECT 'correction', count(*) FILTER (WHERE batch_id > first_batch) FROM valid
"""

EXPORT_SNAPSHOTS_SQL = DAILY_STORE_SQL + """
SELECT coin_id, price_date, coin_id || '_' || strftime(price_date, '%d-%m-%Y') || '.json' AS file_name,
       raw_json AS content
FROM daily
"""
