"""The daily price store and its monthly roll-up.

Tables under one root:

- ``documents`` every valid delivery as it was parsed, one folder for each batch. Documents are written
              here once and never moved again.
- ``daily``   one row per ``(coin_id, price_date)``, partitioned by ``month`` (first day of the month
              of ``price_date``), which names its document by ``batch_folder`` and ``delivery``.
- ``rollup``  one row per ``(coin_id, year, month)`` with max, min and mean of the non-NULL prices and
              their count, partitioned by year.
- ``quarantine`` every delivery that yielded no row, with its path and reason.
- ``files``   the landed files that the store holds. A file is entered last, after the other tables, so
              a merge that was interrupted is done again.

All but the documents are ``MergedTable``s: ``upsert`` adds a batch's rows to them and writes about as much
as the batch holds, however large the store is. The delivery that landed last wins (ties: larger batch id, then
content) and the earliest creation time stays, so replaying any batch, or applying batches in any order, gives the same store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.session import hadoop_fs
from vellum.sources.landed_files import LandedFiles
from vellum.sources.merged import MergedTable
from vellum.sources.snapshots import parse_landed, quarantined
from vellum.sources.tables import table_schema

DAILY_SCHEMA = table_schema(
    "coin_id string, price_date date, price_usd decimal(20,8), volume_usd double, market_cap_usd double, created_at timestamp, "
    "updated_at timestamp, batch_id long, checksum long, batch_folder string, delivery long, month date"
)
ROLLUP_SCHEMA = table_schema(
    "coin_id string, year integer, month integer, max_price decimal(20,8), min_price decimal(20,8), avg_price decimal(20,8), "
    "num_records integer, revision long, period date"
)
QUARANTINE_SCHEMA = table_schema("path string, batch_id long, landed_at timestamp, reason string, landed_year integer")
DELIVERIES_SCHEMA = table_schema(
    "coin_id string, price_date date, landed_at timestamp, batch_id long, valid boolean, price_usd decimal(20,8), volume_usd double, "
    "market_cap_usd double, checksum long, delivery long, raw_json string, batch_folder string"
)

#: How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per coin and day: the delivery that landed last, with the earliest creation time."""
    values = [c for c in DAILY_SCHEMA.fieldNames() if c not in ("coin_id", "price_date", "month", "created_at")]
    latest = F.max_by(F.struct(*values), F.struct("updated_at", "batch_id", "checksum")).alias("latest")
    return rows.groupBy("month", "coin_id", "price_date").agg(latest, F.min("created_at").alias("created_at")).select("*", "latest.*").drop("latest")


def latest_rollups(rows: DataFrame) -> DataFrame:
    """One row per coin and month: the one computed last."""
    keys = ["period", "coin_id", "year", "month"]
    values = [c for c in ROLLUP_SCHEMA.fieldNames() if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "revision").alias("latest")).select(*keys, "latest.*")


def mean_half_up(total: F.Column, count: F.Column, scale: int = 8) -> F.Column:
    """Exact mean of decimals with ``scale`` places, rounded half-up (away from zero) to ``scale`` places.

    Works on the unscaled integer sum ``S`` so no intermediate rounding can tip a
    result the wrong way: with ``r = S mod n``, ``q = (S - r) / n`` is an exact
    integer and the mean is ``q + 1`` when ``2 r >= n``, else ``q``. Every step
    keeps Spark's decimal results exact (an exact quotient, and a final division
    by a power of ten with room for all digits).
    """
    unscaled = (F.abs(total) * F.lit(10**scale)).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    rem = unscaled % n
    q = ((unscaled - rem) / n).cast("decimal(38,0)")
    rounded = F.when(rem * 2 >= n, q + 1).otherwise(q).cast("decimal(20,0)")
    mean = (rounded / F.lit(10**scale)).cast(f"decimal(20,{scale})")
    return F.when(count > 0, F.when(total < 0, -mean).otherwise(mean))


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Roll-up rows for every coin-month present in ``daily``.

    An all-NULL month keeps its row with NULL statistics and count 0.
    """
    g = daily.groupBy("coin_id", F.year("price_date").alias("year"), F.month("price_date").alias("month"))
    return g.agg(
        F.max("price_usd").alias("max_price"),
        F.min("price_usd").alias("min_price"),
        F.sum("price_usd").alias("_sum"),
        F.count("price_usd").alias("_n"),
    ).select(
        "coin_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "max_price",
        "min_price",
        mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_price"),
        F.col("_n").cast("int").alias("num_records"),
        F.make_date("year", "month", F.lit(1)).alias("period"),
    )


class PriceStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        table = lambda name, *rest: MergedTable(spark, f"{self.root}/{name}", *rest)
        self.daily_table = table("daily", "month", DAILY_SCHEMA, latest_deliveries, ("coin_id", "price_date"))
        self.rollup_table = table("rollup", "year", ROLLUP_SCHEMA, latest_rollups, ("coin_id",))
        self.quarantine_table = table("quarantine", "landed_year", QUARANTINE_SCHEMA, lambda rows: rows.dropDuplicates(["landed_year", "path", "landed_at", "batch_id"]), ("path",))
        self.files = LandedFiles(spark, f"{self.root}/files")

    # -- reading ----------------------------------------------------------------------
    def daily(self) -> DataFrame:
        """Stored daily rows without their documents, and the housekeeping columns."""
        return self.daily_table.read()

    def with_documents(self, daily: DataFrame) -> DataFrame:
        """``daily`` rows with the text they were read from, ``raw_json``."""
        documents = self.deliveries().select("batch_folder", "delivery", "raw_json")
        # Daily rows are narrow, so they are the side to hash; documents stream past and are not sorted.
        return documents.join(daily.hint("shuffle_hash"), ["batch_folder", "delivery"], "right")

    def deliveries(self) -> DataFrame:
        """Every valid delivery that was ever merged, also those that others replaced. Some may be there twice."""
        path = f"{self.root}/documents"
        fs, folder = hadoop_fs(self.spark, path)
        if not fs.exists(folder):
            return self.spark.createDataFrame([], DELIVERIES_SCHEMA)
        return self.spark.read.schema(DELIVERIES_SCHEMA).parquet(path).filter("valid")

    def rollup(self) -> DataFrame:
        return self.rollup_table.read().drop("revision")

    def quarantine(self) -> DataFrame:
        return self.quarantine_table.read()

    def months(self) -> list[str]:
        return sorted(self.daily_table.segments())

    def is_empty(self) -> bool:
        return not self.months()

    def is_built(self) -> bool:
        """True once an upsert has published the roll-up, its last table, even if it holds no rows."""
        return self.rollup_table.manifest()["version"] > 0

    # -- writing ----------------------------------------------------------------------
    def ingest(self, landing: str, files_per_batch: int = 200) -> int:
        """Merge the files of a landing table that the store does not hold yet, and return their number.

        Files may lie at any depth and have any name. They are taken oldest first, in batches that bound what one
        merge holds. A file that was changed or removed since it was merged is an error: start a new store then.
        """
        done = 0
        while new := self.files.next(landing, files_per_batch):
            self.upsert(self.spark.read.parquet(*[f.path for f in new]).select("path", "batch_id", "landed_at", "content"))
            self.files.enter(self.spark.createDataFrame(new, "name string, length long, modified timestamp, side long, path string"))
            done += len(new)
        return done

    def upsert(self, landed: DataFrame) -> dict:
        """Merge landed deliveries ``(path, batch_id, landed_at, content)`` into the store.

        Returns ``{"batches": [...], "months": [...]}``. Safe to repeat: a replayed
        batch yields the same winners and creation times, so the rows do not change.
        """
        # Parsed and written once. Whatever follows reads the few narrow columns that it needs from there.
        folder = uuid.uuid4().hex
        path = f"{self.root}/documents/batch_folder={folder}"
        # The flags of the quality report are not needed here, and costly to find.
        rows = parse_landed(landed).drop("has_market_data", "price_present", "price_numeric", "volume_numeric")
        parsed = rows.withColumns(
            {"month": F.trunc("price_date", "month"), "landed_year": F.year("landed_at"), "checksum": F.xxhash64("raw_json"), "delivery": F.monotonically_increasing_id()}
        )
        # Only the quarantine needs the path; coin and day tell the others.
        parsed = parsed.withColumn("path", F.when(~F.col("valid"), F.col("path")))
        parsed.write.parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)

        # A row for each month of valid deliveries, and for each landing year of the others.
        part = F.when(F.col("valid"), F.col("month").cast("string")).otherwise(F.col("landed_year").cast("string")).alias("part")
        held = parsed.groupBy("valid", part).agg(F.count("*").alias("n"), F.collect_set("batch_id").alias("batches")).collect()
        if not held:
            return {"batches": [], "months": []}
        sizes = {valid: {r.part or NO_VALUE: r.n for r in held if r.valid == valid} for valid in (True, False)}
        months = sorted(sizes[True])

        if sizes[False]:
            self.quarantine_table.add(quarantined(parsed).withColumn("landed_year", F.year("landed_at")), sizes[False])

        new = parsed.filter("valid").withColumns(
            {"created_at": F.col("landed_at"), "updated_at": F.col("landed_at"), "batch_folder": F.lit(folder)}
        )
        self.daily_table.add(new, sizes[True])

        # The roll-up of exactly the coin-months that the batch touched, from the months as they are now.
        touched = new.select(F.col("coin_id").alias("_coin"), F.col("month").alias("_month")).distinct().persist()
        try:
            years = {str(r[0]): r[1] for r in touched.groupBy(F.year("_month")).count().collect()}
            # Summed up per coin and month before the join, which then has few rows.
            here = (F.col("coin_id") == F.col("_coin")) & (F.col("period") == F.col("_month"))
            fresh = monthly_rollup(self.daily_table.read(months)).join(touched, here, "left_semi")
            revision = self.rollup_table.manifest()["version"] + 1
            self.rollup_table.add(fresh.withColumn("revision", F.lit(revision).cast("long")), years)
        finally:
            touched.unpersist()
        return {"batches": sorted({b for r in held for b in r.batches}), "months": months}
