"""A manifest that proves which documents a dataset holds: a Merkle tree over every row.

Each row is hashed to a leaf. The leaves of a group, in order, are the bottom of a tree in which every
``WIDTH`` neighbours become their common hash, until one node is left; the groups' last nodes, in order,
are the bottom of a tree of the same kind, whose last node is the root of the dataset.

Trees are built in aligned blocks, each by one task. A builder appends a node to the block's log as soon
as the last node below it is there, which is postorder. Where a node stands in its log follows from the sizes
of the subtrees before it, so a proof (the neighbours of every node on the way to the root) is read from
the logs without searching. The last nodes of the blocks are the leaves of the next tier of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vellum.llm.storage import stored
from vellum.operators.relational import numbered

#: Neighbours that share a parent.
WIDTH = 8
#: Levels that one builder adds on top of its leaves, and the number of leaves that it takes.
LEVELS = 3
BLOCK = WIDTH**LEVELS
#: On the way up: the hashes of the neighbours before and after the node, joined, for each level.
PATH = "array<struct<before: string, after: string>>"
LEVEL = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    text = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the neighbours in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def neighbours(path: Column) -> Column:
    """All neighbours on the way to the root as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def height(leaves: int) -> int:
    """Levels of a block's tree above ``leaves``: as many as lead to one node, or all of them in a tree that goes on above."""
    levels = 0
    while levels < LEVELS and WIDTH**levels < leaves:
        levels += 1
    return levels


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes above and including ``leaves`` in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < WIDTH and i < len(leaves):
                break
            node = sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()
            waiting[level + 1].append(node)
            log.append(node)
    return log


@cache
def log_place(level: int, index: int, leaves: int, levels: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a block."""
    last = min((index + 1) * WIDTH**level, leaves)  # leaves that are appended by then
    below = sum(-(-last // WIDTH**k) for k in range(level + 1))
    return below + sum(index // WIDTH ** (k - level) for k in range(level + 1, levels + 1)) - 1


def log_path(log: list[str], index: int, leaves: int, levels: int) -> list[dict]:
    """The neighbours of leaf ``index`` and of every node above it in a block."""
    path = []
    for level in range(levels):
        first, width = index // WIDTH * WIDTH, -(-leaves // WIDTH**level)
        node = lambda k: log[log_place(level, k, leaves, levels)]
        path.append({"before": "".join(map(node, range(first, index))), "after": "".join(map(node, range(index + 1, min(first + WIDTH, width))))})
        index //= WIDTH
    return path


def build_blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, size, leaves, log, top`` for every block of ``nodes`` (``tree, index, size, node`` and others).

    ``leaves`` holds the block's nodes in order with their other columns, and ``top`` is the last node of its log.
    """
    leaf = F.struct("index", *(c for c in nodes.columns if c not in ("tree", "index", "size")))
    by_index = lambda a, b: (a["index"] - b["index"]).cast("int")
    grouped = nodes.groupBy("tree", F.expr(f"index div {BLOCK}").alias("block"), "size").agg(F.array_sort(F.collect_list(leaf), by_index).alias("leaves"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = zip(batch.column("size").to_pylist(), batch.column("leaves"))
            logs = [append_log(leaves.values.field("node").to_pylist(), height(size)) for size, leaves in blocks]
            yield batch.append_column("log", pa.array(logs, pa.list_(pa.string()))).append_column("top", pa.array([log[-1] for log in logs], pa.string()))

    return stored(grouped.mapInArrow(build, StructType(grouped.schema.fields + StructType.fromDDL("log array<string>, top string").fields)))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of blocks above ``nodes``, the lowest first; the last has one block for each tree."""
    tiers = [build_blocks(nodes)]
    while (tiers[-1].agg(F.max("block")).first()[0] or 0) > 0:
        above = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")
        tiers.append(build_blocks(tiers[-1].select("tree", F.col("block").alias("index"), above, F.col("top").alias("node"))))
    return tiers


def ways_up(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, index, subroot, path, leaf`` for every leaf of ``blocks``.

    ``above`` has ``tree, index, subroot, path`` for every block's top, whose way up each leaf goes on with.
    """
    tops = above.select(F.col("tree").alias("_tree"), F.col("index").alias("_block"), "subroot", F.col("path").alias("above"))
    joined = blocks.join(tops, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
    columns = joined.select("tree", "subroot", "above", "size", "leaves", "log")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size in enumerate(batch.column("size").to_pylist()):
                log, leaves = batch.column("log")[i].as_py(), len(batch.column("leaves")[i])
                found = [log_path(log, k, leaves, height(size)) for k in range(leaves)]
                yield batch.slice(i, 1).append_column("paths", pa.array([found], pa.list_(pa.list_(LEVEL))))

    found = columns.mapInArrow(read, StructType(columns.schema.fields + StructType.fromDDL(f"paths array<{PATH}>").fields))
    each = found.select("tree", "subroot", "above", F.explode(F.arrays_zip("leaves", "paths")).alias("_"))
    return each.select("tree", "_.leaves.index", "subroot", F.concat("_.paths", "above").alias("path"), F.col("_.leaves").alias("leaf"))


class Manifest(NamedTuple):
    """The logs of all groups' trees and of the tree above them, each from its lowest tier up, and the dataset's root."""

    groups: list[DataFrame]
    dataset: list[DataFrame]
    root: str | None

    def logs(self) -> DataFrame:
        """``level, tree, tier, block, log`` of every block, to be kept with the dataset."""
        parts = [
            tier.select(F.lit(level).alias("level"), F.col("tree").cast("string").alias("tree"), F.lit(i).alias("tier"), "block", "log")
            for level, tiers in (("group", self.groups), ("dataset", self.dataset))
            for i, tier in enumerate(tiers)
        ]
        return reduce(DataFrame.unionByName, parts)

    def proofs(self) -> DataFrame:
        """``row, leaf, subroot, root, path`` for every row of the dataset: ``fold(leaf, path)`` gives ``root``."""
        nowhere = F.array().cast(PATH).alias("path")
        top = self.dataset[-1].select("tree", F.lit(0).alias("index"), F.col("top").alias("subroot"), nowhere)
        for tier in reversed(self.dataset):
            top = ways_up(tier, top)
        above = top.select(F.col("leaf.order").alias("tree"), F.lit(0).alias("index"), F.col("leaf.node").alias("subroot"), "path")
        for tier in reversed(self.groups):
            above = ways_up(tier, above)
        return above.select("leaf.row", F.col("leaf.node").alias("leaf"), "subroot", F.lit(self.root).cast("string").alias("root"), "path")


def build_manifest(docs: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[Column]) -> Manifest:
    """The manifest of ``docs``: ``columns`` are hashed, ``group`` names the trees and ``order`` sorts their leaves.

    The values in ``keep`` go along with each row (``row`` of its proof). Nulls sort first, in ``group`` as in
    ``order``, and are told apart from any text. Rows with the same ``order`` stand by their hash, and repeated rows
    are leaves of their own. An empty table has no root and no proofs. Other columns are ignored.
    """
    leaf = leaf_hash([docs[c] for c in columns])
    nodes = docs.select(docs[group].alias("tree"), docs[order].alias("order"), leaf.alias("node"), F.struct(*keep).alias("row"))
    groups = grow(numbered(nodes, ["tree"], ["order", "node"]).drop("order"))
    subroots = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("node"))
    dataset = grow(numbered(subroots, ["tree"], ["order"]))
    root = dataset[-1].first()
    return Manifest(groups, dataset, root and root.top)
