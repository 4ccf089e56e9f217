"""A learned quality score for documents: supervised subword embeddings.

Every word and character n-gram is hashed to a learned vector. The mean vector of a document
goes through a linear layer and a softmax over the labels. Vectors and layer are trained together
by stochastic gradient descent, one document at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.labelled import SAMPLE_DOCUMENTS, held_out, sample_labelled
from vellum.llm.ngrams import Features, softmax
from vellum.llm.words import Words, map_texts, sliced_words, split_words

FEATURES = Features(sizes=(2, 3, 4), buckets=1 << 18, whole_words=True)


#: Stands for a word that repeats the one before it; a mean of vectors cannot tell such texts apart.
REPEAT = "\x01"


def mark_repeats(words: Words) -> Words:
    """Words with every immediate repetition replaced by one common mark."""
    repeated = np.zeros(len(words.codes), bool)
    repeated[1:] = words.codes[1:] == words.codes[:-1]
    repeated[words.starts[:-1][np.diff(words.starts) > 0]] = False
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([REPEAT], words.vocabulary.type)])
    return words._replace(codes=np.where(repeated, len(words.vocabulary), words.codes), vocabulary=vocabulary)


class QualityModel(NamedTuple):
    """What each bucket adds to the log-odds of good quality, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for every text."""
        sums, counts = FEATURES.sums(mark_repeats(split_words(texts)), self.weights[:, None])
        return 1 / (1 + np.exp(-np.clip(sums[:, 0] / np.maximum(counts, 1) + self.bias, -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 3, rate: float = 0.2, seed: int = 7) -> QualityModel:
    """Fit vectors and output layer to labels 0 and 1; without texts every score is one half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (FEATURES.buckets, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2)), np.zeros(2)
    documents = [
        (found, (n / max(1, n.sum())).astype(np.float32))
        for words in sliced_words(texts)
        for found, n in FEATURES.documents(mark_repeats(words))
    ]
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            found, shares = documents[i]
            mean = shares @ vectors[found]
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            step = rate * (1 - done / steps)
            # Scaled so that the document's mean moves by one step, whatever its length.
            vectors[found] -= np.outer(shares / max(1e-9, shares @ shares), step * (layer @ error))
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int, fold_out: int, limit: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model fitted to at most ``limit`` labelled documents outside the held-out fold."""
    sample = sample_labelled(docs, labels.filter("quality in (0, 1)"), "quality", folds, fold_out, limit)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(int))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of good quality, ``predicted`` is 1 from ``threshold`` on. A null
    text scores as an empty one; repeated rows are scored alike; other columns are ignored.
    """
    model = fit_quality(docs, labels, folds, fold_out)
    scored = map_texts(docs, ["doc_id"], lambda texts: [model.score(texts)], "score double")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), folds, fold_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
