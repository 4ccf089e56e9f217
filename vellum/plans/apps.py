"""The scraped app store catalogue: cleaning, summaries and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import clean_numeric
from vellum.operators import charts
from vellum.sources.tables import read_table

POPULAR_CATEGORIES = ["GAME", "FAMILY", "PHOTOGRAPHY", "MEDICAL", "TOOLS", "FINANCE", "LIFESTYLE", "BUSINESS"]


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue rows with installs and price read as numbers.

    Exact repeats are kept once (all columns compared); rows of one app that
    differ anywhere all stay.
    """
    apps = read_table(spark, data_dir, "app_listings").distinct()
    return apps.withColumns(
        {
            "installs": clean_numeric(F.col("installs"), "+,"),
            "price": clean_numeric(F.col("price"), "$"),
        }
    )


def app_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).select(
        "app", "category", "rating", "reviews", "size", "installs", "app_type", "price"
    )


def app_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct names, rated rows and rating level of the catalogue."""
    return catalog(spark, data_dir).agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_distinct("app").alias("distinct_names"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def app_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps and mean rating per category."""
    return catalog(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.avg("rating").alias("mean_rating")
    )


def app_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in ten equal-width bins."""
    return charts.histogram(catalog(spark, data_dir), "rating", 10, count_name="apps")


def app_size_rating_joint(spark: SparkSession, data_dir: str, min_rows: int = 250) -> DataFrame:
    """Size-by-rating cell counts over categories with at least ``min_rows`` complete rows."""
    rows = catalog(spark, data_dir).filter(F.col("rating").isNotNull() & F.col("size").isNotNull())
    big = rows.groupBy("category").count().filter(F.col("count") >= min_rows).select("category")
    kept = rows.join(big, "category", "left_semi")
    return charts.joint_histogram(kept, "size", "rating", 10, count_name="apps")


def popular_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics and mean of prices under $100 in the popular categories."""
    rows = catalog(spark, data_dir).filter(F.col("category").isin(*POPULAR_CATEGORIES) & (F.col("price") < 100))
    return charts.box_stats(rows, ["category"], "price", mean_name="mean_price")


def expensive_apps(spark: SparkSession, data_dir: str, above: float = 200.0) -> DataFrame:
    """Distinct (category, app, price) of apps priced above ``above``."""
    return catalog(spark, data_dir).filter(F.col("price") > above).select("category", "app", "price").distinct()


def installs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics and mean of installs for paid and free apps."""
    rows = catalog(spark, data_dir).filter(F.col("app_type").isin("Paid", "Free"))
    return charts.box_stats(rows, ["app_type"], "installs", mean_name="mean_installs")


def app_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct catalogue rows chosen by a seeded hash of the whole row.

    The hash depends only on the row's values, so the same seed over the same
    input gives the same rows however the table is partitioned; ``limit`` after
    ``orderBy`` runs as a top-k without a full sort.
    """
    # Distinct after the projection: rows that differed only in a dropped column coincide here.
    rows = catalog(spark, data_dir).select("app", "category", "rating", "size", "installs", "app_type", "price").distinct()
    cols = [F.col(c) for c in rows.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    tie = F.sha2(F.to_json(F.struct(*cols)), 256)
    return rows.orderBy(key, tie).limit(n)


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

CATALOG_SQL = """
WITH catalog AS (
    SELECT app, category, rating, reviews, size,
           TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS DOUBLE) AS installs,
           app_type,
           TRY_CAST(replace(price, '$', '') AS DOUBLE) AS price
    FROM (SELECT DISTINCT * FROM app_listings)
)
"""

APP_CATALOG_CLEAN_SQL = CATALOG_SQL + "SELECT * FROM catalog"

APP_TABLE_SUMMARY_SQL = CATALOG_SQL + """
SELECT count(*) AS apps, count(DISTINCT app) AS distinct_names, count(rating) AS rated,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM catalog
"""

APP_CATEGORY_SUMMARY_SQL = CATALOG_SQL + """
SELECT category, count(*) AS apps, avg(rating) AS mean_rating FROM catalog GROUP BY category
"""

APP_RATING_HISTOGRAM_SQL = CATALOG_SQL + """
, v AS (SELECT rating AS x FROM catalog WHERE rating IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i)),
binned AS (
    SELECT CASE WHEN w = 0 THEN 1
                ELSE 1 + (SELECT count(*) FROM range(1, 10) e(j) WHERE x >= lo + j * w) END AS bin
    FROM v, b
)
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, CASE WHEN w = 0 THEN hi ELSE lo + bins.bin * w END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS apps
FROM bins, b
"""

EXPENSIVE_APPS_SQL = CATALOG_SQL + """
SELECT DISTINCT category, app, price FROM catalog WHERE price > 200
"""


def box_stats_sql(rows_sql: str, group: str, value: str, mean_name: str | None) -> str:
    """Box statistics per group in DuckDB: quantile_cont quartiles, whiskers and outliers."""
    mean = f", avg(v) AS {mean_name}" if mean_name else ""
    mean_out = f", q.{mean_name}" if mean_name else ""
    return rows_sql + f"""
, r AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS v FROM rows WHERE {value} IS NOT NULL),
q AS (
    SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3{mean}
    FROM r GROUP BY g
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.g AS {group}, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN r.v >= f.lf THEN r.v END) AS lower_whisker,
       max(CASE WHEN r.v <= f.uf THEN r.v END) AS upper_whisker,
       count(*) FILTER (WHERE r.v < f.lf OR r.v > f.uf) AS outliers{mean_out.replace('q.', 'f.')}
FROM f JOIN r ON r.g = f.g
GROUP BY ALL
"""


POPULAR_CATEGORY_PRICES_SQL = box_stats_sql(
    CATALOG_SQL
    + """, rows AS (SELECT * FROM catalog WHERE category IN ('GAME', 'FAMILY', 'PHOTOGRAPHY', 'MEDICAL', 'TOOLS',
                                                          'FINANCE', 'LIFESTYLE', 'BUSINESS') AND price < 100)""",
    "category",
    "price",
    "mean_price",
)

INSTALLS_BY_TYPE_SQL = box_stats_sql(
    CATALOG_SQL + ", rows AS (SELECT * FROM catalog WHERE app_type IN ('Paid', 'Free'))",
    "app_type",
    "installs",
    "mean_installs",
)

APP_SIZE_RATING_JOINT_SQL = CATALOG_SQL + """
, rows AS (SELECT * FROM catalog WHERE rating IS NOT NULL AND size IS NOT NULL),
kept AS (SELECT * FROM rows WHERE category IN (SELECT category FROM rows GROUP BY category HAVING count(*) >= 250)),
b AS (
    SELECT min(size) AS slo, (max(size) - min(size)) / 10 AS sw, min(rating) AS rlo, (max(rating) - min(rating)) / 10 AS rw
    FROM kept
), binned AS (
    SELECT CAST(CASE WHEN sw = 0 THEN 1 ELSE 1 + (SELECT count(*) FROM range(1, 10) e(j) WHERE size >= slo + j * sw) END AS INTEGER) AS size_bin,
           CAST(CASE WHEN rw = 0 THEN 1 ELSE 1 + (SELECT count(*) FROM range(1, 10) e(j) WHERE rating >= rlo + j * rw) END AS INTEGER) AS rating_bin
    FROM kept, b
)
SELECT size_bin, rating_bin, count(*) AS apps FROM binned GROUP BY size_bin, rating_bin
"""
