"""Which files of a landing table a derived table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import stored_files
from vellum.sources.merged import MergedTable
from vellum.sources.tables import table_schema

SCHEMA = table_schema("name string, length long, modified timestamp, part string")
FILE = SCHEMA.fieldNames()[:3]


class ChangedLandingError(RuntimeError):
    """A landed file that was taken is changed or gone, and its rows cannot be told apart in what was made of it."""


class LandedFiles:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = MergedTable(spark, root, "part", SCHEMA, DataFrame.distinct, ("name",))

    def new(self, landing: str) -> DataFrame:
        """``path, name, length, modified`` of the files in ``landing`` that were not taken yet.

        A file that was taken and has changed or gone since is an error.
        """
        changed = self.changed(landing)
        lost = changed.filter("side < 0").select("name").first()
        if lost:
            raise ChangedLandingError(lost.name)
        return changed.drop("side")

    def next(self, landing: str, limit: int) -> list:
        """Up to ``limit`` new files, oldest first; as ``new``, in one pass."""
        files = self.changed(landing).orderBy("side", "modified", "name").limit(limit).collect()
        if files and files[0].side < 0:
            raise ChangedLandingError(files[0].name)
        return files

    def changed(self, landing: str) -> DataFrame:
        """Files that are new in ``landing`` (``side`` 1) or gone from it (-1); a changed file is both."""
        taken = self.table.read().select(*FILE, F.lit(-1).alias("side"))
        sides = stored_files(self.spark, landing).withColumn("side", F.lit(1)).unionByName(taken, allowMissingColumns=True)
        return sides.groupBy(*FILE).agg(F.sum("side").alias("side"), F.max("path").alias("path")).filter("side <> 0")

    def enter(self, files: DataFrame) -> None:
        """Record files as taken."""
        if count := files.count():
            self.table.add(files.select(*FILE, F.lit("all").alias("part")), {"all": count})
