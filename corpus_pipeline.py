"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps. Between stages the
documents are written as Parquet and read again, so a run that was stopped can go on after the last finished stage.

Rows may hold nulls in any column, repeat, or have no id; every stage keeps them unless it finds a reason in their
text, and of rows with the same id and text the near-duplicate stage keeps one. Empty tables stay empty.
Further columns of the documents are kept. Those called ``shard`` or ``slot`` are called ``document_shard`` and
``document_slot`` in the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vellum.llm.decontamination import drop_leaks
from vellum.llm.jobs import MIXTURE_EXPONENT, SHARDS
from vellum.llm.mixing import mix_sources, tempered_rates
from vellum.llm.near_duplicates import drop_near_duplicates
from vellum.llm.sharding import shard_evenly
from vellum.llm.toxicity import drop_toxic
from vellum.session import checkpoint_root, hadoop_fs
from vellum.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic passages; those without text have none."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates; those without words or without an id form no group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; an item without text is in none."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights; null is a source too."""
    apart = docs.withColumnRenamed("copy", "_copy")  # the mixture numbers its copies in a column of that name
    return mix_sources(apart, tempered_rates(docs, MIXTURE_EXPONENT)).select(*apart.columns).toDF(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_evenly(docs.withColumnsRenamed({"shard": "document_shard", "slot": "document_slot"}), SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The training corpus of ``documents``: every stage applied in order.

    Results of the stages go to ``folder``, by default a new one under the checkpoint folder. Stages that an
    earlier run finished there are not repeated.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        fs, finished = hadoop_fs(spark, f"{folder}/{name}/*/_SUCCESS")
        found = list(fs.globStatus(finished) or [])
        # Every attempt has a folder of its own; one that was stopped has no such mark and is passed over.
        path = found[0].getPath().getParent().toString() if found else f"{folder}/{name}/{uuid.uuid4()}"
        if not found:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
