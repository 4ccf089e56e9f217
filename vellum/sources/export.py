"""Export of one raw document per key and day as a date-partitioned dataset.

Each row carries the document's landing name ``{key}_{dd-MM-yyyy}.json`` and its
text. Writes go through ``VersionedTable``: rewriting a day replaces that day's
documents (a key written again keeps only its newest document), and the reader
sees whole days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.functions.calendar import snapshot_file_name
from vellum.sources.snapshots import key_from_path
from vellum.sources.versioned import VersionedTable

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("month", T.DateType()),
    ]
)


class SnapshotExport:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # Versions are kept per month; each document sits in its day's folder below.
        self.table = VersionedTable(spark, root, "month", EXPORT_SCHEMA, nested=("price_date",), cluster_by=("coin_id",))

    def is_empty(self) -> bool:
        return not self.table.partitions()

    def write(self, docs: DataFrame) -> None:
        """Write ``(coin_id, price_date, raw_json)`` rows, one for each coin and day.

        Later writes of a coin and day replace earlier ones.
        """
        month = F.trunc("price_date", "month")
        months = sorted(r[0].isoformat() for r in docs.select(month).distinct().collect())
        if not months:
            return
        new = docs.select(
            "coin_id",
            snapshot_file_name(F.col("coin_id"), F.col("price_date")).alias("file_name"),
            F.col("raw_json").alias("content"),
            "price_date",
            month.alias("month"),
        )
        # Days that are written again lose their old document; no document is grouped or sorted for it.
        kept = self.table.read(months).join(new.select("coin_id", "price_date"), ["coin_id", "price_date"], "left_anti")
        merged = kept.unionByName(new)
        self.table.replace_partitions(merged, months)

    def read(self) -> DataFrame:
        """Rows ``coin_id, price_date, file_name, content``; coin and date also follow from the name."""
        return self.table.read().select("coin_id", "price_date", "file_name", "content")

    def read_as_landed(self) -> DataFrame:
        """The export as landed rows, so the snapshot parser reads it like a landing area."""
        rows = self.table.read()
        coin, date = key_from_path(F.col("file_name"))
        return rows.select(
            F.concat(F.lit("export/"), F.col("file_name")).alias("path"),
            F.lit(0).cast("long").alias("batch_id"),
            F.lit(None).cast("timestamp").alias("landed_at"),
            F.col("content"),
        ).where(coin.isNotNull() & date.isNotNull())
