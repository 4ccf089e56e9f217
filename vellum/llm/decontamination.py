"""Benchmark decontamination: training documents that hold the text of a test item.

Test items form a BM25 index whose scores are shares: 1 means that a passage has every term of the
item. All passages of all documents are queried. As in block-max WAND, items lie in blocks with the
highest weight of each term in a block, and a block is scored only where those bounds could reach the
threshold. Terms that most items share are left out of the first bound and allowed for by a constant.
Every item found is then verified: its question and its answer must both overlap the document, or, of
an item of several pieces, what a piece that was found holds of them.

A large benchmark is cut into several indexes. Tasks build them, and each reaches the searching tasks as a
broadcast of bounded size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.words import map_texts, shingles, split_words, word_hashes

#: Words of a passage; passages start every half of that, so a piece of half a passage lies within one.
PASSAGE = 128
#: Least BM25 share of an item's terms, and least share of its word triples, for a leak.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.5
#: Share of an item's score that may come from terms left out of the first bound.
COMMON_SHARE = 0.2
#: Bytes of item texts in one index, about; a larger benchmark takes several passes over the documents.
INDEX_BYTES = 8 << 20
BLOCK = 4


class Index(NamedTuple):
    """An inverted index of benchmark items, cut into pieces of half a passage."""

    terms: pa.Array  # distinct terms
    item_of: np.ndarray  # the item of every piece
    weights: dict[int, dict[int, float]]  # per piece, its terms' shares of its score
    block_starts: np.ndarray  # per term, where its blocks begin in the next two
    blocks: np.ndarray
    bounds: np.ndarray
    common: np.ndarray  # whether a term is left out of the first bound
    slack: float  # the most that common terms add to any piece
    ids: list[int]
    questions: list[np.ndarray]  # hashed word triples of every item's question and answer
    answers: list[np.ndarray]
    parts: dict[int, tuple[np.ndarray, np.ndarray]]  # the same for every piece of an item of several pieces


def plain_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words in lower case without punctuation: distinct ones, their numbers in text order, and text starts."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "").dictionary_encode()
    return plain.dictionary, plain.indices.to_numpy(zero_copy_only=False)[words.codes], words.starts


def triples(texts: pa.Array) -> list[np.ndarray]:
    """The set of hashed word triples of every text."""
    return [np.unique(found) for found in triples_in_order(texts)]


def triples_in_order(texts: pa.Array) -> list[np.ndarray]:
    """The hashed word triples of every text, one for each word but the last two."""
    terms, codes, starts = plain_terms(texts)
    words = split_words(pa.array([], pa.string()))._replace(codes=codes, starts=starts, vocabulary=terms)
    hashes, ends = shingles(words, word_hashes(terms), 3)
    return [hashes[a:b] for a, b in zip(ends[:-1], ends[1:])]


def build_index(ids: list[int], texts: list[str], k1: float = 1.2, b: float = 0.75) -> Index:
    """Index items by BM25 with each piece's weights divided by their sum."""
    terms, codes, starts = plain_terms(pa.array(texts, pa.string()))
    half = PASSAGE // 2
    pieces = [(i, codes[p : min(p + half, e)]) for i, (s, e) in enumerate(zip(starts[:-1], starts[1:])) for p in range(s, e, half)]
    counts = [np.unique(piece, return_counts=True) for _, piece in pieces]
    found_in = np.bincount(np.concatenate([t for t, _ in counts] or [np.empty(0, int)]), minlength=len(terms))
    idf = np.log(1 + (len(pieces) - found_in + 0.5) / (found_in + 0.5))
    mean = np.mean([len(piece) for _, piece in pieces]) if pieces else 1.0
    weights, postings = {}, []
    for k, ((_, piece), (found, n)) in enumerate(zip(pieces, counts)):
        share = idf[found] * n * (k1 + 1) / (n + k1 * (1 - b + b * len(piece) / mean))
        share = share / share.sum()
        weights[k] = dict(zip(found.tolist(), share.tolist()))
        postings += [(t, k // BLOCK, w) for t, w in weights[k].items()]
    common, slack = common_terms(weights, found_in)
    term, block, weight = np.array(postings, float).reshape(-1, 3).T
    key, place = np.unique(term * (len(pieces) // BLOCK + 1) + block, return_inverse=True)
    bounds = np.zeros(len(key))
    np.maximum.at(bounds, place, weight)
    owner = (key // (len(pieces) // BLOCK + 1)).astype(int)
    parts = [question_and_answer(text) for text in texts]
    item_of = np.array([i for i, _ in pieces], int)
    return Index(
        terms, item_of, weights, np.searchsorted(owner, np.arange(len(terms) + 1)),
        (key % (len(pieces) // BLOCK + 1)).astype(int), bounds, common, slack, ids,
        *(triples(pa.array(part, pa.string())) for part in (zip(*parts) if parts else ([], []))),
        piece_triples(texts, item_of),
    )


def piece_triples(texts: list[str], item_of: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For every piece of an item of several: the word triples that it holds of the question and of the answer.

    A last piece that is short begins earlier here, since a few words alone prove nothing.
    """
    half, found = PASSAGE // 2, {}
    first = np.searchsorted(item_of, np.arange(len(texts) + 1))
    several = np.flatnonzero(np.diff(first) > 1)
    for i, runs in zip(several, triples_in_order(pa.array([texts[i] for i in several], pa.string()))):
        question = texts[i].strip().rpartition("\n")[0]
        # Triples that reach into the answer belong to it.
        answer = max(0, len(split_words(pa.array([question])).codes) - 2) if question else len(runs)
        for k in range(first[i], first[i + 1]):
            start = min((k - first[i]) * half, len(runs) + 2 - half)
            stop = start + half - 2
            found[int(k)] = np.unique(runs[start : min(stop, answer)]), np.unique(runs[max(start, answer) : stop])
    return found


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text before its last line break, and the rest; all of it and nothing without one.

    Either part borrows up to two words of the other, so that a part of one word has a word triple too.
    """
    question, _, answer = text.strip().rpartition("\n")
    if not question:
        return answer, ""
    words, n = text.split(), len(question.split())
    return " ".join(words[: max(n, 3)]), " ".join(words[max(n - 2, 0) :])


def common_terms(weights: dict[int, dict[int, float]], found_in: np.ndarray) -> tuple[np.ndarray, float]:
    """The most frequent terms that together give no piece over COMMON_SHARE of its score, and the most they give."""
    holders: dict[int, list[int]] = {}
    for piece, terms in weights.items():
        for t in terms:
            holders.setdefault(t, []).append(piece)
    common, given = np.zeros(len(found_in), bool), np.zeros(len(weights))
    for t in np.argsort(-found_in, kind="stable"):
        pieces = holders.get(int(t), [])
        more = given[pieces] + [weights[p][int(t)] for p in pieces]
        if found_in[t] < 2 or (more > COMMON_SHARE).any():
            break
        given[pieces], common[t] = more, True
    return common, float(given.max(initial=0.0))


def candidates(index: Index, codes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Text, first and last word, and block wherever the bounds of a passage's terms could reach the threshold."""
    half = PASSAGE // 2
    halves = np.maximum(1, -(-np.diff(starts) // half))  # passages of each text; the last may be short
    first = np.concatenate([[0], np.cumsum(halves)])
    at = np.flatnonzero((codes >= 0) & ~index.common[codes])
    text = np.searchsorted(starts, at, "right") - 1
    passage = first[text] + (at - starts[text]) // half
    # Every word lies in the passage that starts in its half, and in the one before within the text.
    earlier = passage > first[text]
    pairs = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(index.terms) + np.concatenate([codes[at], codes[at][earlier]]))
    passage, term = np.divmod(pairs, max(1, len(index.terms)))
    sizes = index.block_starts[term + 1] - index.block_starts[term]
    place = np.arange(sizes.sum()) + np.repeat(index.block_starts[term] - np.cumsum(sizes) + sizes, sizes)
    blocks = len(index.item_of) // BLOCK + 1
    key, inverse = np.unique(np.repeat(passage, sizes) * blocks + index.blocks[place], return_inverse=True)
    reached = key[np.bincount(inverse, index.bounds[place], len(key)) + index.slack >= LEAST_SCORE]
    found = []
    for p, block in zip(*(x.tolist() for x in np.divmod(reached, blocks))):
        i = int(np.searchsorted(first, p, "right") - 1)
        begin = int(starts[i] + (p - first[i]) * half)
        found.append((i, begin, min(begin + PASSAGE, int(starts[i + 1])), block))
    return found


def find_leaks(index: Index, texts: pa.Array) -> list[list[dict]]:
    """For every text, the items it holds: id, best passage score, and the overlap of question and answer."""
    terms, codes, starts = plain_terms(texts)
    known = pc.fill_null(pc.index_in(terms, index.terms), -1).to_numpy(zero_copy_only=False)
    codes = known[codes] if len(codes) else codes
    best: dict[tuple[int, int], float] = {}
    scored: dict[tuple[int, int], set[int]] = {}
    for i, begin, end, block in candidates(index, codes, starts):
        present = set(codes[begin:end].tolist())
        for piece in range(block * BLOCK, min((block + 1) * BLOCK, len(index.item_of))):
            score = sum(w for t, w in index.weights[piece].items() if t in present)
            if score >= LEAST_SCORE:
                key = (i, int(index.item_of[piece]))
                best[key] = max(score, best.get(key, 0.0))
                if piece in index.parts:
                    scored.setdefault(key, set()).add(piece)
    leaks: list[list[dict]] = [[] for _ in range(len(texts))]
    suspects = sorted({i for i, _ in best})
    sets = dict(zip(suspects, triples(texts.take(pa.array(suspects, pa.int64()))) if suspects else []))
    overlap = lambda part, whole: float(np.isin(part, whole).mean()) if len(part) else 1.0
    for (i, item), score in sorted(best.items()):
        question, answer = overlap(index.questions[item], sets[i]), overlap(index.answers[item], sets[i])
        pieces = (index.parts[piece] for piece in scored.get((i, item), ()))
        if min(question, answer) >= LEAST_OVERLAP or any(min(overlap(q, sets[i]), overlap(a, sets[i])) >= LEAST_OVERLAP for q, a in pieces):
            leaks[i].append({"item_id": index.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer})
    return leaks


def packed_index(items: pa.Table) -> pa.Table:
    """The index of one part of the items, as bytes."""
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = build_index(items["item_id"].to_pylist(), items["text"].to_pylist())
    return pa.table({"index": pa.array([pickle.dumps(tuple(index))], pa.binary())})


@lru_cache(maxsize=1)
def unpacked(index: Broadcast) -> Index:
    """The index of a broadcast, unpacked once in each worker process."""
    return Index(*pickle.loads(index.value))


def indexes(benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> Iterator[Broadcast]:
    """The benchmark's items with a word, in indexes of about ``index_bytes`` of text each.

    Tasks build the indexes. They pass through the driver one after the other, which keeps none of them in memory.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(r"item_id is not null and text rlike '[\\pL\\pN]'").distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // index_bytes)
    if parts:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        built = stored(items.groupBy(part.alias("part")).applyInArrow(packed_index, "index binary"))
        for row in built.toLocalIterator():
            yield benchmark.sparkSession.sparkContext.broadcast(bytes(row["index"]))


def with_leaks(docs: DataFrame, index: Broadcast, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``leaks``, the items of one index that its text holds."""
    leak = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
    added = "leaks array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
    return map_texts(docs, keep, lambda texts: [pa.array(find_leaks(unpacked(index), texts), pa.list_(leak))], added, text)


def leaked_items(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every document that holds an item.

    An item's question is its text up to the last line break and its answer the rest; without a line
    break all of it is the question. Overlaps are shares of the whole question and answer; of an item
    longer than half a passage, a document may hold a piece only. Null and empty texts hold nothing; repeated rows give repeated
    results; other columns are ignored. An empty benchmark gives no rows.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for index in indexes(benchmark, index_bytes):
        found = found.union(with_leaks(docs, index, ["doc_id"]).select("doc_id", F.inline("leaks")))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns and no others.

    Null and empty texts stay, repeated rows stay or go together, and an empty benchmark drops nothing.
    """
    places = [f"_{i}" for i in range(len(docs.columns))]  # keeps any column apart from the one added
    kept = docs.toDF(*places)
    for index in indexes(benchmark, index_bytes):
        kept = with_leaks(kept, index, places, places[docs.columns.index("text")]).filter(F.size("leaks") == 0).select(*places)
    return kept.toDF(*docs.columns)
