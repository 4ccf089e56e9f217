"""A partitioned table that grows by batches of changes and merges them when it is read.

A batch is written beside what is there, so it costs as much as it holds. To keep reads short, a batch
also takes in the newest segments of a partition that are no larger than itself, like the digits of a
binary counter: a partition has few segments however many batches it got, and a row is written again only when
the segment around it has doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vellum.sources.versioned import _LOCK, VersionedTable


class MergedTable(VersionedTable):
    """``merge`` reduces rows of several batches to the current ones; doing so again or in another order changes nothing.

    It should group by ``partition_col`` and ``cluster_by`` among others: rows to merge then lie together when they are written.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], cluster_by: tuple[str, ...]):
        super().__init__(spark, root, partition_col, schema, cluster_by=cluster_by)
        self.merge = merge

    def segments(self, only: list[str] | None = None) -> dict[str, list]:
        """For every partition its segments, oldest first, each with its token and the rows it was made from."""
        return {k: v for k, v in self.manifest()["partitions"].items() if only is None or k in only}

    def read(self, only: list[str] | None = None) -> DataFrame:
        """The current rows, optionally of the listed partitions only."""
        segments = self.segments(only)
        whole = [(value, found[0][0]) for value, found in segments.items() if len(found) == 1]
        several = [(value, token) for value, found in segments.items() if len(found) > 1 for token, _ in found]
        rows = self._read_versions(whole)
        if not several:
            return rows
        merged = self.merge(self._read_versions(several)).select(*self.schema.fieldNames())
        return rows.unionByName(merged) if whole else merged

    def add(self, changes: DataFrame, sizes: dict[str, int]) -> int:
        """Merge ``changes`` into the table and return its new version; ``sizes`` has their number of rows in each partition."""
        with _LOCK:
            current = self.manifest()
            version = current["version"] + 1
            token, parts, taken_in = self._token(version), dict(current["partitions"]), []
            for value, size in sizes.items():
                kept = list(parts.get(value, []))
                while kept and kept[-1][1] <= size:
                    older, more = kept.pop()
                    taken_in.append((value, older))
                    size += more
                parts[value] = [*kept, [token, size]]
            if sizes:
                rows = changes.select(*self.schema.fieldNames())
                self._write_version(rows.unionByName(self._read_versions(taken_in)) if taken_in else rows, token, self.merge)
            self._publish({"version": version, "partitions": parts, "meta": {}})
            return version
