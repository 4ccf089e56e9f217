"""A partitioned Parquet table that is updated by publishing new partition versions.

Layout under ``root``::

    data/<part>=<value>/v=<token>/part-*.parquet
    _manifest/<version>.json      {"version": n, "partitions": {value: token, ...}, "meta": {...}}

``token`` is the write's version number plus a random suffix, so two writers that
race never put files into the same folder; only the manifest that is published
first takes effect, and the other writer's files stay unreferenced.

A write adds the new files of the touched partitions under a fresh version and then
publishes a manifest naming, for every partition, the version to read. Readers only
follow the newest manifest, so they never see a half-written update, and nothing is
ever deleted: a failed write leaves unreferenced files and the table unchanged.
One writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.session import hadoop_fs

_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer published the same table version first."""


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_col: str,
        schema: T.StructType,
        nested: tuple[str, ...] = (),
        cluster_by: tuple[str, ...] = (),
    ):
        """``schema`` lists the data columns and must include ``partition_col``.

        ``nested`` names finer partition columns written below each version, e.g. a
        day inside a month: versions are tracked per ``partition_col`` value while
        files still sit in one folder per nested value.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.schema = schema
        self.nested = tuple(nested)
        self.cluster_by = tuple(cluster_by)

    # -- manifest -------------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> dict:
        """The newest published manifest (an empty one for a new table)."""
        fs, path = hadoop_fs(self.spark, self._manifest_dir())
        if not fs.exists(path):
            return {"version": 0, "partitions": {}, "meta": {}}
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not versions:
            return {"version": 0, "partitions": {}, "meta": {}}
        return json.loads(self._read_text(f"{self._manifest_dir()}/{versions[-1]:010d}.json"))

    def _read_text(self, path: str) -> str:
        fs, jpath = hadoop_fs(self.spark, path)
        stream = fs.open(jpath)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _publish(self, manifest: dict) -> None:
        final = f"{self._manifest_dir()}/{manifest['version']:010d}.json"
        tmp = f"{self._manifest_dir()}/_tmp-{manifest['version']:010d}-{uuid.uuid4().hex[:12]}.json"
        fs, tpath = hadoop_fs(self.spark, tmp)
        out = fs.create(tpath, True)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        _, fpath = hadoop_fs(self.spark, final)
        if fs.exists(fpath) or not fs.rename(tpath, fpath):
            raise ConcurrentWriteError(f"manifest {final} already exists; another writer published first")

    # -- reading --------------------------------------------------------------------
    def partitions(self) -> dict[str, str]:
        return dict(self.manifest()["partitions"])

    def read(self, only: list[str] | None = None) -> DataFrame:
        """Rows of the current version, optionally of the listed partitions only."""
        parts = self.partitions()
        if only is not None:
            keep = set(only)
            parts = {k: v for k, v in parts.items() if k in keep}
        return self._read_versions(list(parts.items()))

    def _read_versions(self, versions: list[tuple[str, str]]) -> DataFrame:
        """Rows of the given versions, each named by its partition value and token."""
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/{self.partition_col}={k}/v={v}" for k, v in sorted(versions)]
        fields = [f for f in self.schema.fields if f.name not in self.nested]
        fields.append(T.StructField("v", T.StringType()))
        fields += [f for f in self.schema.fields if f.name in self.nested]
        read_schema = T.StructType(fields)
        df = self.spark.read.schema(read_schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return df.select(*self.schema.fieldNames())

    # -- writing --------------------------------------------------------------------
    def replace_partitions(self, rows: DataFrame, touched: list[str], meta: dict | None = None) -> dict:
        """Make ``rows`` the full content of the ``touched`` partitions.

        ``touched`` lists every partition value the update covers (as text, e.g.
        ``'2024-01-01'``); a touched partition that ends up without rows is dropped
        from the manifest. Returns the published manifest.
        """
        with _LOCK:
            current = self.manifest()
            version = current["version"] + 1
            token = self._token(version)
            self._write_version(rows, token)
            written = self._written_partitions(token)
            parts = dict(current["partitions"])
            for value in touched:
                parts.pop(value, None)
            for value in written:
                parts[value] = token
            merged_meta = dict(current.get("meta", {}))
            merged_meta.update(meta or {})
            manifest = {"version": version, "partitions": parts, "meta": merged_meta}
            self._publish(manifest)
            return manifest

    @staticmethod
    def _token(version: int) -> str:
        return f"{version:08d}-{uuid.uuid4().hex[:12]}"

    def _write_version(self, rows: DataFrame, token: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        # Range partitioning keeps each task to a few neighbouring partitions, so a
        # partition is written as a handful of files while a large partition still
        # spreads over many tasks; sorting by ``cluster_by`` tightens row-group
        # statistics for filters on those columns. Rows are merged within these ranges, so
        # they move once, and finding the ranges does not merge them a first time.
        order = [self.partition_col, *self.nested, *self.cluster_by]
        (
            merge(rows.select(*self.schema.fieldNames()).repartitionByRange(*order))
            .select(*self.schema.fieldNames(), F.lit(token).alias("v"))
            .sortWithinPartitions(*order)
            .write.mode("append")
            .partitionBy(self.partition_col, "v", *self.nested)
            .parquet(f"{self.root}/data")
        )

    def _written_partitions(self, token: str) -> list[str]:
        fs, path = hadoop_fs(self.spark, f"{self.root}/data")
        if not fs.exists(path):
            return []
        prefix = f"{self.partition_col}="
        found = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if not name.startswith(prefix):
                continue
            _, vpath = hadoop_fs(self.spark, f"{self.root}/data/{name}/v={token}")
            if fs.exists(vpath):
                found.append(self._unescape(name[len(prefix):]))
        return found

    def _unescape(self, value: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(value)
