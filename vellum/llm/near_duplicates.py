"""Near-duplicate documents: MinHash signatures joined within a distance, links confirmed on whole texts.

Two documents are linked when their sets of five-word shingles are similar enough. Each distinct set
gets a signature of b-bit minimum hashes, which differ in about as many places as the sets do in their
share of shingles. Signatures are cut into chunks: by the pigeonhole principle, two signatures within
the distance agree in some chunk but for ``CHUNK_ERRORS`` places. So every chunk is written once for
each choice of places that may differ, and documents that share any such key are candidates.

Copies are joined into one set first. Within a key, candidates are compared with a few pivots instead
of each other; only where that leaves a key's documents unconnected are the rest compared too, so large
groups cost little and no link between different texts is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.storage import stored
from vellum.llm.words import map_texts, mix, shingles, split_words, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 75
#: The signature: chunks of b-bit hashes. All pairs that differ in at most CHUNKS * (CHUNK_ERRORS + 1) - 1 = 15 of
#: the 32 places are found; a pair at the least similarity differs in 8 on average and is missed once in 45,000 times.
CHUNKS, CHUNK_SIZE, CHUNK_ERRORS, BITS = 8, 4, 1, 20
#: Sets on either side of a block that is compared at once.
COMPARED_SETS = 1000
SEEDS = mix(np.arange(1, CHUNKS * CHUNK_SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted set of shingle hashes of every text, A-Z in lower case."""
    words = split_words(pc.ascii_lower(texts))
    hashes, starts = shingles(words, word_hashes(words.vocabulary), SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set."""
    return np.array([(shingle_set * seed).min() for seed in SEEDS])


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For every signature, a key for each chunk and each choice of CHUNK_ERRORS places left out."""
    places = (mix(signatures) >> np.uint64(64 - BITS)).reshape(-1, CHUNKS, CHUNK_SIZE)
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(CHUNK_SIZE), CHUNK_SIZE - CHUNK_ERRORS):
            key = np.full(len(places), len(keys), np.uint64)
            for k in kept:
                key = (key << np.uint64(BITS)) | places[:, chunk, k]
            keys.append(mix(key + np.uint64(len(keys))))
    return np.column_stack(keys)


def fingerprint(shingle_set: np.ndarray) -> np.uint64:
    """A 64-bit name for a set."""
    return np.add.reduce(mix(shingle_set))


def sketch(texts: pa.Array) -> list:
    """Per text: the size of its shingle set, the set's fingerprint, and its chunk keys (none for an empty set)."""
    sets = shingle_sets(texts)
    filled = [i for i, found in enumerate(sets) if len(found)]
    keys = chunk_keys(np.array([signature(sets[i]) for i in filled], np.uint64).reshape(-1, len(SEEDS)))
    ends = np.cumsum([0, *(keys.shape[1] * bool(len(found)) for found in sets)])
    return [
        np.array([len(found) for found in sets], np.int64),
        np.array([fingerprint(found) for found in sets], np.uint64).view(np.int64),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
    ]


def named_sets(texts: pa.Array) -> list:
    """Per text: the fingerprint of its shingle set, and the set."""
    sets = shingle_sets(texts)
    ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
    shingles_ = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
    return [np.array([fingerprint(found) for found in sets], np.uint64).view(np.int64), pa.ListArray.from_arrays(ends, pa.array(shingles_))]


def ordered(a: str, b: str) -> list[Column]:
    """The two ends of a pair as ``a`` and ``b``, the smaller first."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def alike_in_size(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_shingles"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * shared >= SIMILARITY * either).select("a", "b")


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Every set of a key beside two pivots of that key: one that most keys of a group share, and one of the key's own."""
    candidate = F.struct("node", "size")
    pivots = members.groupBy("key").agg(
        F.array(F.min(candidate), F.min_by(candidate, F.xxhash64("key", "node"))).alias("pivots")
    )
    beside = members.join(pivots, "key").select("node", "size", F.explode("pivots").alias("pivot"))
    return beside.filter((F.col("node") != F.col("pivot.node")) & alike_in_size("size", "pivot.size")).select(*ordered("node", "pivot.node")).distinct()


def open_keys(members: DataFrame, components: DataFrame) -> DataFrame:
    """``key, node, component, outside`` for keys whose sets are not all connected or compared yet.

    ``outside`` marks sets beyond a key's largest component, ``n`` and ``n_outside`` count both. A key
    of two sets had its only pair compared, and of keys with the very same sets one is enough.
    """
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("sets"))
    largest = F.struct("n", "component")
    keys = parts.groupBy("key").agg(
        F.max(largest)["component"].alias("largest"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("n_outside"), F.sum("sets").alias("sets")
    )
    keys = keys.filter("n > 2 and n_outside > 0").groupBy("sets", "n").agg(F.min(F.struct("key", "largest", "n_outside")).alias("kept"))
    return placed.join(keys.select("n", "kept.*"), "key").select("key", "node", "component", (F.col("component") != F.col("largest")).alias("outside"), "n", "n_outside")


def remaining_links(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components (``a``, ``b``) that the pivots did not show.

    Every set outside a key's largest component is compared with all sets of the key, in blocks of
    bounded size. A block gives the components that are linked, never the pairs of sets.
    """
    rows = stored(open_keys(members, components))
    blocks = lambda n: F.ceil(F.col(n) / COMPARED_SETS).cast("int")
    own = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    outside = rows.filter("outside").select("key", "node", "component", F.lit(True).alias("asks"), own("n_outside").alias("row"), every("n").alias("column"))
    inside = rows.select("key", "node", "component", F.lit(False).alias("asks"), own("n").alias("column"), every("n_outside").alias("row"))
    grid = outside.unionByName(inside).join(sets, "node")
    return grid.groupBy("key", "row", "column").applyInArrow(linked_components, "a long, b long").distinct()


def linked_components(block: pa.Table) -> pa.Table:
    """The components of the asking sets of a block beside those of the sets that they are similar to."""
    block = block.combine_chunks()
    asks, components = block["asks"].to_numpy(), block["component"].to_numpy()
    lists = block["shingles"].chunk(0)
    starts, values = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
    sizes = np.diff(starts)
    answers = np.flatnonzero(~asks)
    # An inverted index: for every shingle, the answering sets that hold it.
    held = np.repeat(~asks, sizes)
    order = np.argsort(values[held], kind="stable")
    index, holders = values[held][order], np.repeat(np.arange(len(sizes)), sizes)[held][order]
    links = set()
    for i in np.flatnonzero(asks):
        own = values[starts[i] : starts[i + 1]]
        first, last = np.searchsorted(index, own), np.searchsorted(index, own, "right")
        n = last - first
        shared = np.bincount(holders[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)], minlength=len(sizes))[answers]
        similar = 100 * shared >= SIMILARITY * (len(own) + sizes[answers] - shared)
        links.update((int(components[i]), int(c)) for c in np.unique(components[answers[similar]]) if c != components[i])
    pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents linked directly or through others form a component, named for its smallest ``doc_id``;
    ``kept`` marks the document with that id. A null text, or one without words, has no shingles and
    stays alone, and so does a row without ``doc_id``, which is kept. Other columns are ignored.
    """
    sketched = stored(map_texts(docs, ["doc_id"], sketch, "n_shingles long, node long, keys array<long>"))
    distinct = (
        sketched.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"))
    )
    keyed = distinct.select("node", "doc_id", "size", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keyed.join(shared, "key", "left_semi"))

    wanted = members.select("doc_id").distinct().hint("shuffle_hash")
    sets = stored(map_texts(docs.join(wanted, "doc_id", "left_semi"), [], named_sets, "node long, shingles array<long>").dropDuplicates(["node"]))
    components = stored(connected_components(confirmed(pivot_pairs(members), sets)))
    merged = connected_components(remaining_links(members, components, sets))
    return with_components(sketched, distinct, components, merged)


def with_components(sketched: DataFrame, distinct: DataFrame, components: DataFrame, merged: DataFrame) -> DataFrame:
    """Every document with the smallest ``doc_id`` of its component."""
    merged = merged.toDF("component", "whole")
    placed = (
        distinct.select("node", "doc_id")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(merged, "component", "left")
        .select("node", "doc_id", F.coalesce("whole", "component").alias("component"))
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node"))
    return (
        sketched.select("doc_id", "n_shingles", linked.alias("node"))
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    That is the one with the smallest ``doc_id``; of rows with the same id and text one stays. Different
    texts with the same id are different documents. Rows without ``doc_id`` all stay.
    """
    columns = [f"_{i}" for i in range(len(docs.columns))]
    doc_id, text = (F.col(columns[docs.columns.index(c)]) for c in ("doc_id", "text"))
    # Ids may repeat, so documents are told apart by their text too.
    name = F.when(doc_id.isNotNull(), F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text")))
    rows = docs.toDF(*columns).withColumn("_name", name)
    groups = near_duplicates(rows.select(F.col("_name").alias("doc_id"), text.alias("text")))
    dropped = groups.filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    single = Window.partitionBy("_name").orderBy(F.xxhash64(*columns))
    left = rows.filter(doc_id.isNotNull()).join(dropped, F.col("_name") == F.col("_dropped"), "left_anti")
    once = left.withColumn("_row", F.row_number().over(single)).filter("_row = 1")
    return once.select(*columns).union(rows.filter(doc_id.isNull()).select(*columns)).toDF(*docs.columns)
