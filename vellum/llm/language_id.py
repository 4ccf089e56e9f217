"""Language identification: sparse multinomial logistic regression on character n-grams.

N-gram shares of a document are weighted by inverse document frequency over the corpus. The
weights are learned by follow-the-regularised-leader with L1 and L2 penalties, which leaves most
of them at exactly zero, and a temperature fitted on documents set aside makes the probabilities
match how often the prediction is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.labelled import SAMPLE_DOCUMENTS, fold, held_out, sample_every_label
from vellum.llm.ngrams import Features, softmax
from vellum.llm.words import fold_texts, map_texts, sliced_words, split_words

FEATURES = Features(sizes=(2, 3), buckets=1 << 16)
UNDETERMINED = "und"
#: N-gram shares are far below 1; this brings a document's features to about unit length.
SCALE = 10.0


class LanguageModel(NamedTuple):
    """Languages, the weight of each bucket for each language (inverse document frequency included), and biases."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability; ``und`` and 0 for a text without a letter."""
        sums, counts = FEATURES.sums(split_words(texts), self.weights)
        chances = softmax(sums / np.maximum(counts, 1)[:, None] + self.bias)
        known = np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool)
        best = chances.argmax(axis=1)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)], np.where(known, chances.max(axis=1), 0.0)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """The weight of every bucket, from the number of ``docs`` that it occurs in."""

    def count(slices: Iterator[pa.Array]) -> pa.RecordBatch:
        found, documents = np.zeros(FEATURES.buckets + 1, np.int64), 0
        for texts in slices:
            for buckets, _ in FEATURES.documents(split_words(texts)):
                found[buckets] += 1
                documents += 1
        found[-1] = documents
        seen = np.flatnonzero(found)
        return pa.record_batch({"bucket": seen, "documents": found[seen]})

    rows = fold_texts(docs, count, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents").alias("documents"))
    table = rows.toArrow()  # a row for each bucket at most
    found = np.zeros(FEATURES.buckets + 1)
    found[table["bucket"].to_numpy()] = table["documents"].to_numpy()
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def train(
    texts: pa.Array, labels: list[str], idf: np.ndarray, l1: float = 0.05, l2: float = 0.1, rate: float = 0.5, epochs: int = 2
) -> LanguageModel | None:
    """Fit weights on four fifths of the texts and the temperature on the rest; None without texts."""
    if not len(texts):
        return None
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    documents = [
        (found, SCALE * idf[found] * n / max(1, n.sum())) for words in sliced_words(texts) for found, n in FEATURES.documents(words)
    ]
    apart = np.arange(len(documents)) % 5 == 4
    gradients, squares = np.zeros((2, FEATURES.buckets + 1, len(languages)))

    def weights(rows: np.ndarray) -> np.ndarray:
        z = gradients[rows]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / (1 / rate + np.sqrt(squares[rows]) / rate + l2))

    for _ in range(epochs):
        for i in np.flatnonzero(~apart):
            rows, values = np.append(documents[i][0], FEATURES.buckets), np.append(documents[i][1], 1.0)
            current = weights(rows)
            error = softmax(values @ current)
            error[wanted[i]] -= 1
            gradient = np.outer(values, error)
            gradients[rows] += gradient - (np.sqrt(squares[rows] + gradient**2) - np.sqrt(squares[rows])) / rate * current
            squares[rows] += gradient**2
    learned = weights(np.arange(FEATURES.buckets + 1))
    held = np.flatnonzero(apart) if apart.any() else np.arange(len(documents))
    logits = np.array([documents[i][1] @ learned[documents[i][0]] + learned[-1] for i in held])
    sharpness = min(np.geomspace(0.1, 30, 120), key=lambda s: -np.log(softmax(s * logits)[np.arange(len(held)), wanted[held]] + 1e-12).sum())
    return LanguageModel(languages, sharpness * SCALE * idf[:, None] * learned[:-1], sharpness * learned[-1])


def fit_languages(docs: DataFrame, folds: int, fold_out: int, limit: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """A model of the languages that ``docs`` names outside the held-out fold.

    Document frequencies come from all those documents, weights from about
    ``limit`` of them, among which no language is missing.
    """
    learnable = docs.filter(F.col("lang").isNotNull() & (fold(F.col("doc_id"), folds) != fold_out))
    sample = sample_every_label(docs, "lang", folds, fold_out, limit)
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist(), inverse_document_frequency(learnable))


def identify_language(docs: DataFrame, folds: int = 3, fold_out: int = 1) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is one of the values of ``lang`` in the rows learned from. A null text, one without
    a letter, or any text where nothing could be learned gives ``und`` with score 0. Repeated rows are
    predicted alike; other columns are ignored.
    """
    model = fit_languages(docs, folds, fold_out)
    predict = model.predict if model else lambda texts: ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
    predicted = map_texts(docs, ["doc_id"], predict, "lang_pred string, score double")
    return predicted.select("doc_id", held_out(F.col("doc_id"), folds, fold_out).alias("held_out"), "lang_pred", "score")
