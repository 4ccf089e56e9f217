"""Landed daily price documents.

A landing area holds one JSON document per coin and day, named
``{coin_id}_{dd-MM-yyyy}.json`` under a batch folder. Coin ids may contain ``_``,
so the name is split at its last underscore. The documents arrive either as files
(read whole, with their names) or as a table of ``(path, batch_id, landed_at,
content)`` rows; both give the same parsed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.json_fields import json_decimal, json_double, parse_json_or_null

PRICE_PATH = "$.market_data.current_price.usd"
VOLUME_PATH = "$.market_data.total_volume.usd"
MARKET_CAP_PATH = "$.market_data.market_cap.usd"

_LINE_BREAK = r"[\n\r\u0085\u2028\u2029]"


def file_stem(path: Column) -> Column:
    """Last path segment without a trailing ``.json``."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.endswith(".json"), F.left(name, F.length(name) - 5)).otherwise(name)


def key_from_path(path: Column) -> tuple[Column, Column]:
    """(coin_id, price_date) taken from a landed file's name; a name with a line break has no coin."""
    stem = file_stem(path)
    date_text = F.when(stem.contains("_"), F.substring_index(stem, "_", -1))
    coin = F.left(stem, F.length(stem) - F.length(date_text) - 1)
    return (
        F.when((coin != "") & ~coin.rlike(_LINE_BREAK), coin),
        F.try_to_date(date_text, "dd-MM-yyyy"),
    )


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every ``*.json`` under ``landing_dir`` whole, one row per file.

    Gives ``path, batch_id, landed_at, content``: the batch is taken from a
    ``batch=N`` folder when present and the landing time is the file's
    modification time.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .text(landing_dir, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )
    batch = F.regexp_extract("path", r"batch=(\d+)", 1)
    return raw.select(
        "path",
        F.when(batch != "", batch.cast("long")).otherwise(F.lit(0).cast("long")).alias("batch_id"),
        "landed_at",
        "content",
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    A landing table stored as one large file is read by one task, and JSON
    parsing is the costly step; a round-robin shuffle of those rows first lets
    every core parse. A scan that already has enough partitions is left as is,
    so large inputs never pay for the shuffle, and so is a stream.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_landed(landed: DataFrame) -> DataFrame:
    """Parse landed rows into candidate daily rows, keeping every delivery.

    Output columns: ``path, batch_id, landed_at, coin_id, price_date, valid,
    price_usd decimal(20,8), volume_usd, market_cap_usd, raw_json`` plus the
    defect flags ``has_market_data, price_present, price_numeric, volume_numeric``.
    ``valid`` is false for content that is not JSON or a name that does not parse.
    """
    # JSON allows a key to repeat; the last value counts.
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    coin, date = key_from_path(F.col("path"))
    doc = parse_json_or_null(F.col("content"))
    return (
        spread(landed).select("path", "batch_id", "landed_at", "content", doc.alias("_doc"))
        .withColumn("coin_id", coin)
        .withColumn("price_date", date)
        .select(
            "path",
            "batch_id",
            "landed_at",
            "coin_id",
            "price_date",
            (F.col("_doc").isNotNull() & F.col("coin_id").isNotNull() & F.col("price_date").isNotNull()).alias("valid"),
            F.col("_doc").isNull().alias("invalid_json"),
            json_decimal(F.col("_doc"), PRICE_PATH).alias("price_usd"),
            json_double(F.col("_doc"), VOLUME_PATH).alias("volume_usd"),
            json_double(F.col("_doc"), MARKET_CAP_PATH).alias("market_cap_usd"),
            F.col("content").alias("raw_json"),
            _object_present(F.col("_doc"), "$.market_data").alias("has_market_data"),
            _value_present(F.col("_doc"), PRICE_PATH).alias("price_present"),
            json_double(F.col("_doc"), PRICE_PATH).isNotNull().alias("price_numeric"),
            json_double(F.col("_doc"), VOLUME_PATH).isNotNull().alias("volume_numeric"),
        )
    )


def _object_present(doc: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def _value_present(doc: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.coalesce(kind != "VOID", F.lit(False))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Deliveries that yield no daily row, with their path and the reason."""
    return parsed.filter(~F.col("valid")).select(
        "path",
        "batch_id",
        "landed_at",
        F.when(F.col("invalid_json"), F.lit("invalid_json")).otherwise(F.lit("bad_file_name")).alias("reason"),
    )
