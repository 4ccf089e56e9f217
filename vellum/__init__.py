"""vellum: tabular and time-series analytics as composable Spark DataFrame jobs.

Subpackages:

- ``sources``   readers and writers: CSV, landed price documents, the versioned
                daily price store with its monthly roll-up, JDBC tables.
- ``functions`` column expressions: JSON number extraction, numeric cleaning,
                UTC parsing, calendar fields.
- ``operators`` DataFrame -> DataFrame building blocks: relational helpers,
                profiling, chart statistics, keyed time-series windows,
                categorical recoding, ML preparation and models.
- ``plans``     the analyses themselves, one function per question, each taking
                ``(spark, data_dir)`` and returning a DataFrame.
- ``streaming`` incremental ingest of landed documents with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
