"""Whole texts as arrays of words, inside Arrow tasks.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Texts are worked on in slices of a few megabytes, so a task's memory does not
follow the size of its batches; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """Words of several texts: ``codes[starts[i]:starts[i + 1]]`` number the words of text i in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop


def split_words(texts: pa.Array) -> Words:
    """The words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty string, which is no word.
    kept = codes != pc.index(encoded.dictionary, "").as_py()
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    return Words(codes[kept], starts, encoded.dictionary)


def sliced_words(texts: pa.Array) -> Iterator[Words]:
    """The words of every text, a slice of texts at a time."""
    for start, stop in slices(texts):
        yield split_words(texts.slice(start, stop - start))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every task."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_ngrams(vocabulary: pa.Array, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of every word between two boundary marks, and the word of each."""
    joined = " " + " ".join(vocabulary.to_pylist()) + " "
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    marks = np.cumsum(points == 32)
    owners, hashes = [], []
    for n in sizes:
        count = len(points) - n + 1
        if count <= 0:
            continue
        rolling = np.full(count, n, np.uint64)
        for k in range(n):
            rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + points[k : k + count]
        # An n-gram may begin or end with a boundary, but none may lie inside it.
        inside = marks[n - 2 : n - 2 + count] == marks[:count]
        owners.append(marks[:count][inside] - 1)
        hashes.append(mix(rolling[inside]))
    return np.concatenate(owners or [np.empty(0, np.int64)]), np.concatenate(hashes or [np.empty(0, np.uint64)])


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the position where each text's runs start.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    values, lengths = hashes[words.codes], np.diff(words.starts)
    factor = np.uint64(0x9E3779B97F4A7C15)
    count = max(0, len(values) - size + 1)
    rolling = np.zeros(count, np.uint64)
    for k in range(size):
        rolling = rolling * factor + values[k : k + count]
    runs = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(starts[-1], np.uint64)
    long = np.repeat(lengths >= size, runs)
    first = np.repeat(words.starts[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    out[long] = rolling[first[long]]
    for i in np.flatnonzero((lengths > 0) & (lengths < size)):
        value = np.uint64(lengths[i])
        for x in values[words.starts[i] : words.starts[i + 1]]:
            value = np.uint64((int(value) * int(factor) + int(x)) & 0xFFFFFFFFFFFFFFFF)
        out[starts[i]] = value
    return mix(out), starts


def map_texts(
    docs: DataFrame, keep: Sequence[str], compute: Callable[[pa.Array], Sequence], added: str, text: str = "text"
) -> DataFrame:
    """Columns ``keep`` of every row beside the columns ``added`` that ``compute`` makes of its text."""
    fields = StructType.fromDDL(added).fields
    schema = StructType([docs.schema[c] for c in keep] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for start, stop in slices(texts):
                made = compute(texts.slice(start, stop - start))
                kept = [batch.column(i).slice(start, stop - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x) for x in made)], names=names)

    return docs.select(*keep, docs[text].cast("string").alias("_text")).mapInArrow(run, schema)


def fold_texts(docs: DataFrame, compute: Callable[[Iterator[pa.Array]], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """One batch of figures for each task, made by ``compute`` from all texts of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield compute(b.column(0).slice(i, j - i) for b in batches for i, j in slices(b.column(0)))

    return docs.select(docs[text].cast("string").alias("_text")).mapInArrow(run, schema)
