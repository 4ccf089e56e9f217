"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the mixture over its share of the corpus.
A document is repeated as often as a Poisson variable with that mean says, drawn by inverting the
distribution at a point that a hash of the document's id fixes. A document without an id is drawn by
its content and its number among equal ones. Copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.storage import stored

#: Most sources whose rates are broadcast; with more, rates are joined by a shuffle over salted keys.
BROADCAST_SOURCES = 100_000
SALTS = 64


def source_name(source: str = "source") -> Column:
    """The name of a row's source, where null stays apart from any value."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def tempered_rates(docs: DataFrame, exponent: float) -> DataFrame:
    """``source_name, rate``: repetitions that bring every source to a share in proportion to its size to the ``exponent``.

    Size is the length of the texts. With 1 the corpus keeps its mixture, with 0 all sources weigh the
    same. The mixture is as large as the corpus. A source without any text is taken as it is.
    """
    sizes = docs.groupBy(source_name().alias("source_name")).agg(F.sum(F.octet_length("text")).alias("size"))
    weight = F.pow("size", F.lit(exponent))
    total = sizes.filter("size > 0").agg(F.sum("size").alias("total"), F.sum(weight).alias("weights"))
    rate = F.when(F.col("size") > 0, weight / F.col("weights") * F.col("total") / F.col("size")).otherwise(1.0)
    return sizes.crossJoin(total).select("source_name", rate.alias("rate"))  # total is one row


def with_distribution(rates: DataFrame) -> DataFrame:
    """``rates`` with ``chances``: the Poisson probabilities of at most 0, 1, 2, ... repetitions."""
    rate = F.col("rate")
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.array(F.exp(-rate)).alias("chances"), (-rate).alias("log"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate) - F.log(k)
        return F.struct(F.array_append(done["chances"], F.element_at(done["chances"], -1) + F.exp(log)).alias("chances"), log.alias("log"))

    chances = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda done: done["chances"])
    return rates.withColumn("chances", F.when(rate > 0, chances).otherwise(F.array(F.lit(1.0))))


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` beside the rates of their source; a source that ``rates`` lacks is left out."""
    if rates.count() <= BROADCAST_SOURCES:
        return docs.join(F.broadcast(rates), "source_name")
    salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return docs.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(salted, ["source_name", "salt"])


def told_apart(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row``, a struct of ``columns``, and ``own``: null beside a ``doc_id``, else a hash that no two rows share."""
    row = F.struct(*columns).alias("row")
    named = docs.filter(F.col("doc_id").isNotNull()).select(row, F.lit(None).cast("long").alias("own"))
    equal = docs.filter(F.col("doc_id").isNull()).select(row).groupBy("row").agg(F.count("*").alias("n"))
    numbered = equal.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("number"))
    return named.union(numbered.select("row", F.xxhash64(F.to_json("row"), "number")))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The columns of ``docs`` and ``copy``, a row for every repetition (from 1), in random order.

    ``rates`` has ``source_name`` and ``rate``. Null sources count as a source. Rows with the same
    ``doc_id`` are repeated equally often, rows without one each on their own. A column of ``docs`` that is called ``copy`` is replaced.
    """
    columns = [c for c in docs.columns if c != "copy"]
    # A hash passes over nulls, so of doc_id and own it takes the one that a row has.
    draw = F.xxhash64(F.lit(seed), "row.doc_id", "own").alias("draw")
    rows = told_apart(docs, columns).select(source_name("row.source").alias("source_name"), "row", "own", draw)
    point = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    times = F.size(F.filter("chances", lambda chance: chance <= point))
    repeated = with_rates(rows, stored(with_distribution(rates))).withColumn("times", times).filter("times > 0")
    copies = repeated.select("row", "own", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    place = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "own", "copy"))
    return place.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
