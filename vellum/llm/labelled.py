"""Labelled documents for fitting a classifier, kept apart from those held out to judge it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 4_000
#: Documents of each label that a sample of every label has at least, if there are so many.
LEAST_OF_LABEL = 200


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, which depends on its id alone; null without an id."""
    return F.crc32(doc_id.cast("string")) % folds


def held_out(doc_id: Column, folds: int, fold_out: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(fold(doc_id, folds) == fold_out, F.lit(False))


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold_out: int, limit: int = SAMPLE_DOCUMENTS
) -> pa.Table:
    """``text`` and ``label`` of at most ``limit`` documents outside the held-out fold.

    Documents are taken by a hash of their id, so the sample is spread over the whole
    corpus and is the same on every run. Rows without an id, text or label are left out.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .filter(F.col("label").isNotNull() & (fold(F.col("doc_id"), folds) != fold_out))
        .distinct()
        .orderBy(order, "doc_id", "label")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    # The sample's ids are bounded by ``limit``, so they may be broadcast.
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .orderBy(order, "doc_id", F.xxhash64("text"))
        .limit(limit)
        .select("text", "label")
        .toArrow()
    )


def sample_every_label(docs: DataFrame, label: str, folds: int, fold_out: int, limit: int = SAMPLE_DOCUMENTS, least: int = LEAST_OF_LABEL) -> pa.Table:
    """``text`` and ``label`` of about ``limit`` documents, with ``least`` of every label that has so many.

    That is the sample of ``sample_labelled``; labels with fewer than ``least`` documents in it are taken
    from the whole corpus instead, ``least`` of each at most.
    """
    common = sample_labelled(docs, docs, label, folds, fold_out, limit)
    counts = common["label"].value_counts().to_pylist()
    enough = [count["values"] for count in counts if count["counts"] >= least]
    common = common.filter(pc.is_in(common["label"], pa.array(enough, common["label"].type)))
    order = F.xxhash64("doc_id")
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id", F.xxhash64("text")))
    rare = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(label).alias("label"))
        .filter(F.col("text").isNotNull() & F.col("label").isNotNull() & (fold(F.col("doc_id"), folds) != fold_out))
        .filter(~F.col("label").isin(enough))
        .withColumn("place", place)
        .filter(F.col("place") <= least)
        .orderBy("place", "label")
        .select("text", "label")
        .toArrow()
    )
    if not len(rare):
        return common
    # In random order, so that no label comes last.
    shuffled = np.random.default_rng(0).permutation(len(common) + len(rare))
    return pa.concat_tables([common, rare.cast(common.schema)]).take(shuffled)
