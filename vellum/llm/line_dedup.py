"""Removing lines that many documents share.

Lines are compared by hashes of their keys: trimmed, with A-Z in lower case. Hashes are partitioned by
range together with the document, so one very common line spreads over many ranges. Within a range
they are sorted by document and position, and a line's first occurrence in each document is marked as
the rows stream by; these are counted over all ranges. What a shared line loses is then looked up range
by range, so its copies never meet in one task. The result is a compressed bitmap of dropped lines for
each document, not text. Every shared line stays in the last document that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest key, in code points, and fewest documents of a line that is dropped.
LEAST_LENGTH, LEAST_DOCUMENTS = 40, 5


def text_lines() -> Column:
    """The lines of ``text``; a null text is one empty line."""
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    # lower() changes other letters too, but a text of single bytes has none.
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def text_hash() -> Column:
    """Tells texts with the same ``doc_id`` apart."""
    return F.xxhash64("text").alias("text_hash")


def ranged_lines(docs: DataFrame) -> DataFrame:
    """``hash, check, doc_id, text_hash, line, first, range`` for every long line.

    ``first`` marks a line's first occurrence in its document. Ranges are numbered in the order of
    ``hash, check, doc_id``, so a line's ranges follow each other.
    """
    lines = docs.filter("doc_id is not null").select("doc_id", text_hash(), F.posexplode(text_lines()).alias("line", "text"))
    long = lines.filter(F.length(F.btrim("text", F.lit(BLANKS))) >= LEAST_LENGTH).withColumn("key", line_key(F.col("text")))
    # Two hashes make 128 bits: different lines never meet in practice.
    hashed = stored(long.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "text_hash", "line"))
    ranged = hashed.repartitionByRange("hash", "check", "doc_id").withColumn("range", F.spark_partition_id())
    # The ranges already hold whole documents of a line, so this window sorts them but moves nothing.
    position = Window.partitionBy("hash", "check", "doc_id").orderBy("line")
    return stored(ranged.withColumn("first", F.row_number().over(position) == 1))


def shared_line_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, dropped`` for texts that lose a line: a map from n to 64 bits for lines 64n to 64n + 63.

    Blocks of lines that are all kept are left out of the map.
    """
    lines = ranged_lines(docs)
    holders = lines.groupBy("hash", "check").agg(
        F.count_if("first").alias("holders"), F.max("doc_id").alias("last"), F.min("range").alias("from"), F.max("range").alias("to")
    )
    shared = holders.filter(F.col("holders") >= LEAST_DOCUMENTS).select("hash", "check", "last", F.explode(F.sequence("from", "to")).alias("range"))
    dropped = lines.join(shared, ["hash", "check", "range"]).filter("doc_id < last")
    bit = F.expr("shiftleft(1L, line % 64)")
    blocks = dropped.groupBy("doc_id", "text_hash", F.expr("cast(line div 64 as int)").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines whose bit is not set."""
    bits = lambda at: F.coalesce(F.try_element_at(dropped, F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
    return F.filter(lines, lambda _, at: F.getbit(bits(at), at % 64) == 0)


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for every row of ``docs``.

    A line with a key of at least 40 characters that at least five documents hold stays only in the
    document with the largest ``doc_id`` among them. Rows with the same ``doc_id`` count once; each loses
    the shared lines of its own text. A row without ``doc_id`` loses none. A null text is read as one empty line.
    """
    # Bitmaps are far smaller than texts, so they are the side to hash.
    joined = docs.select("doc_id", "text", text_hash()).join(shared_line_bitmaps(docs).hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
    count = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept_lines(text_lines(), F.col("dropped")), "\n"))
    return joined.select("doc_id", F.size(text_lines()).cast("long").alias("n_lines"), F.coalesce(count, F.lit(0)).alias("n_dropped"), kept.alias("kept_text"))
