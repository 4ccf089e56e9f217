"""Incremental ingest of landed price documents with Structured Streaming.

The landing area is read as a file stream. Every micro-batch is merged into the
price store by ``PriceStore.upsert`` inside ``foreachBatch``, in the order of its batch ids, which also
refreshes the roll-up of the coin-months that it touched and quarantines
invalid documents. There is no watermark: a late file or a correction simply
revises its month.

Progress lives in the stream's checkpoint, so a restarted query resumes with the
next unprocessed files. If a run stops after the store published a batch but
before the checkpoint recorded it, the batch is replayed on restart; the merge
keeps the latest landing per key and the earliest creation time, so the replay
leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.price_store import PriceStore
from vellum.sources.tables import table_schema

LANDED_SCHEMA = table_schema("path string, batch_id long, landed_at timestamp, content string")
#: Deliveries that are merged together at most, unless a single batch id has more.
DELIVERIES_PER_MERGE = 5_000_000


def read_stream(spark: SparkSession, files_per_trigger: int | None):
    """A reader of files at any depth, oldest first; ``files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def source_file() -> list:
    """The file that a streamed row comes from, as the price store records it."""
    names = {"file_path": "name", "file_size": "length", "file_modification_time": "modified"}
    return [F.col(f"_metadata.{field}").alias(name) for field, name in names.items()]


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows ``(path, batch_id, landed_at, content)`` from Parquet files of any name, with their file."""
    return read_stream(spark, files_per_trigger).schema(LANDED_SCHEMA).parquet(landing_dir).select("*", *source_file())


def landed_json_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows from ``*.json`` documents, each file read whole.

    The batch id comes from a ``batch=N`` folder in the path (0 without one) and
    the landing time is the file's modification time.
    """
    # ``wholetext`` must be the reader argument; as an option the text is still split into lines.
    raw = read_stream(spark, files_per_trigger).option("pathGlobFilter", "*.json").text(landing_dir, wholetext=True)
    batch = F.regexp_extract("_metadata.file_path", r"batch=(\d+)", 1)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.when(batch != "", batch.cast("long")).otherwise(F.lit(0).cast("long")).alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
        *source_file(),
    )


def in_batch_order(rows: DataFrame, most: int = DELIVERIES_PER_MERGE) -> Iterator[DataFrame]:
    """``rows`` in pieces of consecutive batch ids, lowest first and rows without one before all, with up to ``most`` rows each."""
    sizes = rows.groupBy("batch_id").count().orderBy("batch_id").collect()  # a row for each landing run
    if not sizes:
        return
    starts, held = [], 0
    for batch_id, count in sizes:
        if starts and held + count > most:
            starts.append(batch_id)
            held = 0
        elif not starts:
            starts.append(None)
        held += count
    for low, high in zip(starts, [*starts[1:], None]):
        at_least = F.lit(True) if low is None else F.col("batch_id") >= low
        below = F.lit(True) if high is None else F.coalesce(F.col("batch_id") < high, F.lit(True))
        yield rows.filter(at_least & below)


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    source: str = "parquet",
) -> PriceStore:
    """Process every file landed so far (``availableNow``), then stop; return the store.

    ``source`` is ``parquet`` for files of landed rows or ``json`` for a folder of
    landed documents. Call again later to pick up new files: the checkpoint
    remembers what was done. A file that was changed or removed after it was merged is an error:
    begin with a new store and checkpoint then.
    """
    store = PriceStore(spark, store_root)
    if source == "parquet":
        if not store.files.next(landing_dir, 1):
            return store

    def merge(batch: DataFrame, epoch_id: int) -> None:
        for rows in in_batch_order(batch):
            store.upsert(rows.select(*LANDED_SCHEMA.fieldNames()))
        store.files.enter(batch.select("name", "length", "modified").distinct())

    stream = landed_json_stream if source == "json" else landed_stream
    query = (
        stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
