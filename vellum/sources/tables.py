"""Table readers: Parquet tables by name, CSV exports and relational sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_schema(columns: str) -> T.StructType:
    """A schema from ``name type`` pairs separated by commas; unlike a DDL string it needs no running session."""
    schema = T.StructType()
    for column in columns.split(", "):
        schema.add(*column.split(" "))
    return schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Every field is quoted, so text keeps its commas, quotes, line breaks and outer blanks, and empty
#: text stays apart from a missing value, which is written as this.
CSV_NULL = "\\N"
CSV_OPTIONS = {"escape": '"', "multiLine": True, "nullValue": CSV_NULL, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Export a table as CSV files that ``read_csv`` and ``read_headerless`` read back unchanged."""
    df.write.options(**CSV_OPTIONS, quoteAll=True, emptyValue="").csv(path, header=header)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header row, UTF-8; quoted fields may hold commas and line breaks.

    Pass ``schema`` in production; without it types are inferred, which costs an
    extra pass over the files.
    """
    reader = spark.read.options(**CSV_OPTIONS, header=True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def read_headerless(spark: SparkSession, path: str, names: Sequence[str] | None = None, schema=None) -> DataFrame:
    """CSV without a header: columns are positional and get ``names`` (default ``c0..cN``)."""
    reader = spark.read.options(**CSV_OPTIONS, header=False)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
    if names is None:
        names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A relational table read in parallel ranges of ``partition_column``.

    Filters and column selections applied to the result are pushed to the database
    by Spark's JDBC source, so only matching rows cross the network.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )


def read_positional(spark: SparkSession, data_dir: str, name: str, names: Sequence[str]) -> DataFrame:
    """A table exported without a header: columns are taken by position and named ``names``.

    Whatever the stored column names are, the i-th column becomes ``names[i]``.
    """
    df = read_table(spark, data_dir, name)
    if len(df.columns) != len(names):
        raise ValueError(f"{name} has {len(df.columns)} columns, expected {len(names)}")
    return df.toDF(*names)


def read_exports(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table delivered as one or more exports, unioned by column name.

    ``{data_dir}/{name}.parquet`` may be a file (one export), a folder of part files
    (one export), or a folder whose sub-folders are separate exports; the exports
    are read separately and unioned by name, so an export with its columns in
    another order, or missing one, still lines up.
    """
    from vellum.session import hadoop_fs

    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, jpath = hadoop_fs(spark, path)
    status = fs.getFileStatus(jpath)
    if not status.isDirectory():
        return spark.read.parquet(path)
    exports = [st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()]
    parts = [spark.read.parquet(p) for p in sorted(exports)]
    loose = [st for st in fs.listStatus(jpath) if st.isFile() and st.getPath().getName().endswith(".parquet")]
    if loose or not parts:
        parts.append(spark.read.option("pathGlobFilter", "*.parquet").parquet(path))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
