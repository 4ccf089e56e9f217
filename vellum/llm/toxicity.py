"""Toxic passages of documents, found as maximum-scoring segments.

Every word has a score: how much likelier it is in a toxic passage than elsewhere. Scores are
log-odds between toxic and clean labelled documents, with a Dirichlet prior from the word counts
of the whole corpus. Most words score slightly below zero, so a linear-time scan finds all maximal
segments whose sum stands out. Extreme-value statistics turn a segment's sum into the number of
such segments that chance would give in a text of that length, and the document's score adds up
those that chance does not explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.labelled import SAMPLE_DOCUMENTS, held_out, sample_labelled
from vellum.llm.words import Words, fold_texts, map_texts, sliced_words, slices, split_words, word_hashes

#: Besides itself, a word counts as each of its beginnings of these lengths, so that unseen forms of a word are known.
STEMS = (4, 5, 6)
#: Share of a toxic passage's words that are toxic themselves.
DENSITY = 0.1
#: Words in the prior's pseudo-document.
PRIOR_WORDS = 3_000.0
#: Standard errors taken off a log-odds, so that a word seen once or twice proves little.
CAUTION = 1.64
#: Log-odds from which a word tells anything; topics and languages alone shift words by less.
LEAST_ODDS = 1.0
#: Evidence beyond this adds nothing to a document's probability.
MOST_EVIDENCE = 30.0
#: Segments expected by chance in a document, above which a segment is ignored.
SIGNIFICANCE = 0.1


class Passage(NamedTuple):
    """Words ``first`` to ``last`` of a text, and the summed score."""

    first: int
    last: int
    score: float


class ToxicityModel(NamedTuple):
    """Scores of toxic tokens (sorted hashes), the extreme-value parameters, and the calibration of evidence."""

    tokens: np.ndarray
    scores: np.ndarray
    decay: float
    rate: float
    slope: float
    offset: float

    def word_scores(self, words: Words) -> np.ndarray:
        """The score of every word of the vocabulary."""
        best = np.full(len(words.vocabulary), np.log(1 - DENSITY))
        if len(self.tokens):
            for tokens in word_tokens(words.vocabulary):
                place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
                best = np.maximum(best, np.where(self.tokens[place] == tokens, self.scores[place], -np.inf))
        return best

    def passages(self, words: Words) -> list[list[Passage]]:
        """Every maximal segment of every text."""
        scores = self.word_scores(words)[words.codes]
        return [maximal_segments(scores[a:b]) for a, b in zip(words.starts[:-1], words.starts[1:])]

    def expected(self, passage: Passage, length: int) -> float:
        """Segments of at least this score that chance gives in a text of ``length`` words."""
        return self.rate * length * np.exp(-self.decay * passage.score)

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The evidence against every text, in units of log-chance, and its significant passages."""
        words = split_words(texts)
        evidence, kept = np.zeros(len(texts)), []
        for i, (passages, length) in enumerate(zip(self.passages(words), np.diff(words.starts))):
            chances = [self.expected(p, length) for p in passages]
            kept.append([p._asdict() for p, e in zip(passages, chances) if e < SIGNIFICANCE])
            evidence[i] = sum(-np.log(max(e, 1e-300)) for e in chances if e < SIGNIFICANCE)
        return evidence, kept

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The probability that a text is toxic, and its significant passages."""
        evidence, passages = self.assess(texts)
        return 1 / (1 + np.exp(-self.slope * np.minimum(evidence, MOST_EVIDENCE) - self.offset)), passages


def word_tokens(vocabulary: pa.Array) -> list[np.ndarray]:
    """Hashes of every word in lower case without punctuation, and of its stems; 0 where there is none."""
    plain = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN]+", "")
    lengths = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    tokens = [np.where(lengths > 0, word_hashes(plain), np.uint64(0))]
    for size in STEMS:
        stems = pc.utf8_slice_codeunits(plain, 0, size).dictionary_encode()
        # A stem is another token than the word that is spelled like it.
        hashes = word_hashes(stems.dictionary) ^ np.uint64(size)
        tokens.append(np.where(lengths > size, hashes[stems.indices.to_numpy(zero_copy_only=False)], np.uint64(0)))
    return tokens


def maximal_segments(scores: np.ndarray) -> list[Passage]:
    """All maximal scoring segments of a sequence: no extension or part of one scores more.

    A single pass keeps a list of candidates, each with the sum before it, the sum at its end and a link to the
    nearest earlier candidate that starts from a lower sum. It merges those that a new positive score joins. The
    links skip candidates that can join nothing any more, so the time is in proportion to the length.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    candidates: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, end = at, sums[at], sums[at + 1]
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower][2] >= before:
                lower = candidates[lower][4]
            if lower < 0 or candidates[lower][3] >= end:
                break
            joined = lower
            first, _, before, _, lower = candidates[joined]
            del candidates[joined:]
        candidates.append((first, at, before, end, lower))
    return [Passage(first, last, end - before) for first, last, before, end, _ in candidates]


def token_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct tokens of ``texts``, how often each occurs, and the number of words.

    A word counts once in a document: a text that repeats one word hundreds of times is one witness.
    """
    tokens, counts, total = [], [], 0
    for words in sliced_words(texts):
        size = len(words.vocabulary)
        once = np.unique(words.owners() * size + words.codes) % max(1, size)
        often = np.bincount(once, minlength=size)
        total += len(once)
        for found in word_tokens(words.vocabulary):
            tokens.append(found[found > 0])
            counts.append(often[found > 0])
    distinct, place = np.unique(np.concatenate(tokens or [np.empty(0, np.uint64)]), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts or [np.empty(0)]), len(distinct)), total


def corpus_counts(docs: DataFrame, tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of ``tokens`` (sorted) occurs in all ``docs``, and the number of words."""

    def count(slices: Iterator[pa.Array]) -> pa.RecordBatch:
        found = np.zeros(len(tokens) + 1, np.int64)
        for texts in slices:
            distinct, often, total = token_counts(texts)
            shared, here, there = np.intersect1d(distinct, tokens, assume_unique=True, return_indices=True)
            found[there] += often[here].astype(np.int64)
            found[-1] += total
        seen = np.flatnonzero(found)
        return pa.record_batch({"token": seen, "count": found[seen]})

    table = fold_texts(docs, count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    found = np.zeros(len(tokens) + 1)
    found[table["token"].to_numpy()] = table["count"].to_numpy()
    return found[:-1], int(found[-1])


def suspicious_tokens(toxic: pa.Array, clean: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Tokens that toxic texts use more often than clean ones, their counts in either, and the words of either."""
    tokens, in_toxic, words_toxic = token_counts(toxic)
    others, in_clean, words_clean = token_counts(clean)
    _, here, there = np.intersect1d(tokens, others, assume_unique=True, return_indices=True)
    clean_counts = np.zeros(len(tokens))
    clean_counts[here] = in_clean[there]
    more = (in_toxic > 1) & (in_toxic * max(1, words_clean) > clean_counts * max(1, words_toxic))
    return tokens[more], in_toxic[more], clean_counts[more], words_toxic, words_clean


def cautious_log_odds(in_toxic, in_clean, words_toxic: int, words_clean: int, prior) -> np.ndarray:
    """Log-odds of each token between toxic and clean text under a Dirichlet prior, less a margin for chance."""
    odds = lambda count, words: np.log(count + prior) - np.log(words + PRIOR_WORDS - count - prior)
    error = np.sqrt(1 / (in_toxic + prior) + 1 / (in_clean + prior))
    return odds(in_toxic, words_toxic) - odds(in_clean, words_clean) - CAUTION * error


def decay_of(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive solution of ``sum(share * exp(decay * score)) = 1``, where words not in ``shares`` score lowest."""
    rest, low = max(0.0, 1 - shares.sum()), np.log(1 - DENSITY)
    excess = lambda x: shares @ np.exp(x * scores) + rest * np.exp(x * low) - 1
    below, above = 1e-3, 5.0
    if excess(above) <= 0:
        return above
    for _ in range(60):
        middle = (below + above) / 2
        below, above = (middle, above) if excess(middle) < 0 else (below, middle)
    return above


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int, fold_out: int, limit: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model from labelled documents outside the held-out fold and the word counts of all ``docs``.

    At most ``limit`` documents of each label are read. Without toxic documents nothing is toxic.
    """
    sample = {
        label: sample_labelled(docs, labels.filter(F.col("toxic") == label), "toxic", folds, fold_out, limit)["text"].combine_chunks()
        for label in (0, 1)
    }
    tokens, in_toxic, in_clean, words_toxic, words_clean = suspicious_tokens(sample[1], sample[0])
    counts, total = corpus_counts(docs, tokens)
    prior = np.maximum(counts, 1) / max(1, total) * PRIOR_WORDS
    odds = cautious_log_odds(in_toxic, in_clean, words_toxic, words_clean, prior)
    telling = odds > LEAST_ODDS
    scores = np.log(1 - DENSITY + DENSITY * np.exp(odds[telling]))
    shares = (in_clean + prior)[telling] / (words_clean + PRIOR_WORDS)
    return calibrate(tokens[telling], scores, shares, sample[0], sample[1])


def calibrate(tokens: np.ndarray, scores: np.ndarray, shares: np.ndarray, clean: pa.Array, toxic: pa.Array) -> ToxicityModel:
    """Extreme-value parameters from clean texts, then a logistic curve from evidence to probability.

    ``shares`` are those of the tokens among the words of clean text.
    """
    model = ToxicityModel(tokens, scores, decay_of(scores, shares), 1.0, 1.0, 0.0)
    found, weight = 0, 0.0
    for words in sliced_words(clean):
        for passages, length in zip(model.passages(words), np.diff(words.starts)):
            # For the highest of many sums, rate * length * exp(-decay * sum) has mean 1.
            found += length > 0
            weight += length * np.exp(-model.decay * max((p.score for p in passages), default=0.0))
    model = model._replace(rate=(found + 1) / (weight + 1))
    evidence = [model.assess(part.slice(a, b - a))[0] for part in (clean, toxic) for a, b in slices(part)]
    slope, offset = fit_logistic(np.minimum(np.concatenate(evidence or [[]]), MOST_EVIDENCE), np.repeat([0.0, 1.0], [len(clean), len(toxic)]))
    return model._replace(slope=slope, offset=offset)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float]:
    """Slope and offset of a logistic curve through 0/1 outcomes, by Newton's method with a small ridge."""
    design, fitted = np.column_stack([x, np.ones(len(x))]), np.array([0.0, -1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fitted, -500, 500)))
        gradient = design.T @ (chance - y) + penalty * (fitted - [0.0, -1.0])
        fitted = fitted - np.linalg.solve((design.T * (chance * (1 - chance))) @ design + penalty * np.eye(2), gradient)
    return max(0.0, float(fitted[0])), float(fitted[1])


def judge_texts(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``toxicity`` (0 to 1) and ``toxic_passages``.

    A passage gives the numbers of its first and last word, from 0, and its score. Texts that are null
    or have no word hold no passage. Repeated rows are judged alike.
    """
    added = "toxicity double, toxic_passages array<struct<first: int, last: int, score: double>>"
    passages = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def judge(texts: pa.Array):
        chances, found = model.judge(texts)
        return chances, pa.array(found, passages)

    return map_texts(docs, keep, judge, added, text)


def toxic_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, fold_out: int = 0, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted, passages`` for every row: ``predicted`` is 1 from ``threshold`` on."""
    return judge_texts(docs, fit_toxicity(docs, labels, folds, fold_out), ["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id"), folds, fold_out).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        F.col("toxic_passages").alias("passages"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5, fold_out: int = 0, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are less likely toxic than ``threshold``, with all their columns and no others."""
    model = fit_toxicity(docs, labels, folds, fold_out)
    places = [f"_{i}" for i in range(len(docs.columns))]  # keeps any column apart from those added
    judged = judge_texts(docs.toDF(*places), model, places, places[docs.columns.index("text")])
    return judged.filter(F.col("toxicity") < threshold).select(*places).toDF(*docs.columns)
