"""Hashed character n-grams of documents, and linear scores over them.

Texts repeat most of their words, so n-grams are hashed once for each distinct word of a
slice and carried to the documents through word counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vellum.llm.words import Words, word_hashes, word_ngrams


class Features(NamedTuple):
    """How words turn into hashed features: n-gram sizes, number of buckets, and whether whole words count too."""

    sizes: Sequence[int]
    buckets: int
    whole_words: bool = False

    def of_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The word and the bucket of every feature."""
        owner, hashes = word_ngrams(vocabulary, self.sizes)
        if self.whole_words:
            owner = np.concatenate([owner, np.arange(len(vocabulary))])
            hashes = np.concatenate([hashes, word_hashes(vocabulary)])
        return owner, (hashes % np.uint64(self.buckets)).astype(np.int64)

    def documents(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct buckets of every text and how often each occurs."""
        owner, buckets = self.of_words(words.vocabulary)
        buckets = buckets[np.argsort(owner, kind="stable")]
        sizes = np.bincount(owner, minlength=len(words.vocabulary))
        ends = np.cumsum(sizes)
        for start, stop in zip(words.starts[:-1], words.starts[1:]):
            codes, counts = np.unique(words.codes[start:stop], return_counts=True)
            n = sizes[codes]
            at = np.arange(n.sum()) + np.repeat(ends[codes] - np.cumsum(n), n)
            found, place = np.unique(buckets[at], return_inverse=True)
            yield found, np.bincount(place, np.repeat(counts, n), len(found))

    def sums(self, words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every text, the summed ``weights`` (a row for each bucket) of its features and their number."""
        owner, buckets = self.of_words(words.vocabulary)
        size, texts, documents = len(words.vocabulary), len(words.starts) - 1, words.owners()
        per_text = lambda by_word: np.bincount(documents, by_word[words.codes], texts)
        totals = [per_text(np.bincount(owner, column[buckets], size)) for column in weights.T]
        return np.column_stack(totals), per_text(np.bincount(owner, minlength=size))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)
