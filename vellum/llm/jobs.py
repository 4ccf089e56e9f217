"""The operations of this package over stored tables: each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.centroids import cluster_vectors
from vellum.llm.decontamination import leaked_items
from vellum.llm.language_id import identify_language
from vellum.llm.line_dedup import LOWER, UPPER, drop_shared_lines
from vellum.llm.manifest import build_manifest, fold, leaf_hash, neighbours
from vellum.llm.mixing import mix_sources, tempered_rates
from vellum.llm.near_duplicates import near_duplicates
from vellum.llm.quality_classifier import score_quality
from vellum.llm.quality_rules import judge_quality
from vellum.llm.secret_scan import KNOWN, NOVEL, find_secrets, written
from vellum.llm.sharding import shard_evenly
from vellum.llm.toxicity import toxic_documents
from vellum.sources.tables import read_table

#: Shards of a training run.
SHARDS = 16
#: Sources weigh as their size to this power: large sources still lead, small ones are repeated.
MIXTURE_EXPONENT = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards differ by one row at most and hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_evenly(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from documents that name theirs."""
    return identify_language(read_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether they are usual for its language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_rates(docs, MIXTURE_EXPONENT))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines that many documents share are gone, as a digest."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic and its toxic passages, learned from labelled ones."""
    return toxic_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document: how many of each known shape, and where all of them stand."""
    known = F.filter("secrets", lambda s: s["kind"] != NOVEL)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", *map(count, KNOWN), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of eight centroids for each embedding, after ten rounds of moving them."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=8, size=64, rounds=10, seed=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the manifest of all documents, and whether it is still as recorded.

    To show that changes are noticed, every third document (by a checksum of its id) is checked with its
    A-Z in lower case.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", UPPER, LOWER)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_hash([lower if c == "text" else docs[c] for c in columns]))
    proofs = build_manifest(docs, columns, "lang", "doc_id", [docs["doc_id"], changed.alias("changed")]).proofs()
    folded = fold(F.coalesce("row.changed", "leaf"), F.col("path")).alias("folded_root")
    return proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(neighbours(F.col("path")), 256).alias("proof_sha256"), folded).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
