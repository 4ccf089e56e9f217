"""Cutting a corpus into shards of equal length that all hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked. Ordering all rows by their
fractional rank, the rank divided by the source's size, interleaves the sources evenly, so equal
stretches of that order are shards with the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.mixing import source_name, told_apart

#: Ranks are counted within this many ranges of the order, so that no task sorts a whole source.
RANGES = 4096


def shard_evenly(docs: DataFrame, shards: int, seed: int = 0, stratum: str = "source") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within a shard).

    Shards differ by one row at most. Their rows of a stratum are off its even share by no more than two
    plus the number of strata, however large it is. Null strata form a stratum. Rows with the same ``doc_id`` stand together, those without one anywhere;
    which of equal rows comes first is open. An empty table gives an empty result. Columns of ``docs`` that are called ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # A hash passes over nulls, so of doc_id and own it takes the one that a row has.
    key = F.xxhash64(F.lit(seed), "row.doc_id", "own")
    keyed = told_apart(docs, columns).select("row", source_name(f"row.{stratum}").alias("stratum"), key.alias("key"), F.shiftright(key, 52).alias("range"))

    counts = keyed.groupBy("stratum", "range").agg(F.count("*").alias("n"))
    source = Window.partitionBy("stratum")
    before = F.coalesce(F.sum("n").over(source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("stratum", "range", before.alias("before"), F.sum("n").over(source).alias("size"))
    within = F.row_number().over(Window.partitionBy("stratum", "range").orderBy("key", F.xxhash64("row")))
    ranked = keyed.join(starts, ["stratum", "range"]).withColumn("rank", within + F.col("before"))

    # The row ranked r of n stands at (2r - 1) / 2n of the order; whole numbers keep that exact.
    sizes = counts.groupBy("stratum").agg(F.sum("n").alias("size"))
    part = F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))).alias("part")
    earlier = F.expr(f"(2 * size * part + {RANGES - 1}) div {2 * RANGES}")
    parts = sizes.select("size", part).groupBy("part").agg(F.sum(earlier).alias("earlier"), F.sum("size").alias("total"))
    placed = ranked.withColumn("part", F.expr(f"((2 * rank - 1) * {RANGES}) div (2 * size)"))
    order = Window.partitionBy("part").orderBy((2 * F.col("rank") - 1) / (2 * F.col("size")), F.xxhash64(F.lit(seed), "stratum"), "stratum")
    # A row for each of RANGES parts is small enough to broadcast.
    position = placed.join(F.broadcast(parts), "part").withColumn("position", F.col("earlier") + F.row_number().over(order) - 1)
    cut = position.withColumn("shard", F.expr(f"cast(position * {shards} div total as int)"))
    return cut.select("row.*", "shard", F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot"))
