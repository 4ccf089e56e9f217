"""Prize winners: shares by decade, first and repeat winners, age at award."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators import charts
from vellum.operators import relational as R
from vellum.sources.tables import read_table

DOMINANT_COUNTRY = "United Boix"


def laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "laureates")


def trimmed(col: str) -> F.Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def decade(col: str = "year") -> F.Column:
    return (F.floor(F.col(col) / 10) * 10).cast("long")


def laureate_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prize rows per non-NULL sex, largest first."""
    rows = laureates(spark, data_dir).filter(F.col("sex").isNotNull())
    return rows.groupBy("sex").agg(F.count(F.lit(1)).alias("winners")).orderBy(F.col("winners").desc(), "sex")


def top_birth_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most common trimmed birth countries, ranked (ties by name)."""
    c = trimmed("birth_country")
    counts = (
        laureates(spark, data_dir)
        .filter(F.col("birth_country").isNotNull())
        .groupBy(c.alias("birth_country"))
        .agg(F.count(F.lit(1)).alias("winners"))
    )
    top = counts.orderBy(F.col("winners").desc(), F.col("birth_country")).limit(n)
    # The window numbers at most ``n`` rows that the top-k left.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("winners").desc(), F.col("birth_country"))).alias("rank"),
        "birth_country",
        "winners",
    )


def dominant_country_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each decade's rows born in the dominant country (NULL counts as not)."""
    born = F.coalesce(trimmed("birth_country") == DOMINANT_COUNTRY, F.lit(False))
    return (
        laureates(spark, data_dir)
        .groupBy(decade().alias("decade"))
        .agg(F.avg(born.cast("double")).alias("share"), F.count(F.lit(1)).alias("winners"))
    )


def female_share_by_decade_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of female rows per decade and category (NULL sex counts as not female)."""
    female = F.coalesce(F.col("sex") == "Female", F.lit(False))
    return (
        laureates(spark, data_dir)
        .groupBy(decade().alias("decade"), "category")
        .agg(F.avg(female.cast("double")).alias("share"), F.count(F.lit(1)).alias("winners"))
    )


def first_female_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female winners of the earliest year with one, ties kept."""
    fem = laureates(spark, data_dir).filter(F.col("sex") == "Female")
    return R.rows_at_group_extreme(fem, [], "year", "min").select("laureate_id", "year", "category", "full_name").distinct()


def repeat_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of names that appear on at least two rows.

    The qualifying names come from a grouped count and are joined back, so no
    name's rows are gathered into one window partition.
    """
    rows = laureates(spark, data_dir)
    return R.filter_groups(rows, ["full_name"], 2).select(
        "full_name", "laureate_id", "year", "category", "prize_share", "organization_name"
    )


def ages(spark: SparkSession, data_dir: str) -> DataFrame:
    born = F.try_to_date(F.col("birth_date"), "yyyy-MM-dd")
    rows = laureates(spark, data_dir).withColumn("_born", born).filter(F.col("_born").isNotNull())
    return rows.select(
        "laureate_id", "year", "category", "full_name", (F.col("year") - F.year("_born")).cast("long").alias("age")
    ).dropDuplicates(["laureate_id", "year", "category"])


def laureate_age_at_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in the prize year by calendar years, one row per laureate, year and category."""
    return ages(spark, data_dir)


def oldest_youngest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest and the youngest winner (ties: earlier year, smaller id, category)."""
    a = ages(spark, data_dir)
    tie = [F.col("year"), F.col("laureate_id"), F.col("category")]
    oldest = a.orderBy(F.col("age").desc(), *tie).limit(1).withColumn("which", F.lit("oldest"))
    youngest = a.orderBy(F.col("age").asc(), *tie).limit(1).withColumn("which", F.lit("youngest"))
    return oldest.unionByName(youngest).select("which", "laureate_id", "full_name", "year", "category", "age")


def age_trend_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust local linear trend of age at award against prize year, overall and per category.

    Rows: ``scope`` (``all`` or the category), ``year``, ``fitted_age`` and the
    number of rows in the scope.
    """
    a = ages(spark, data_dir)
    # Each row appears once in scope "all" and once in its category; one fit covers both.
    scoped = a.withColumn("scope", F.explode(F.array(F.lit("all"), F.col("category"))))
    both = charts.lowess(scoped, "year", "age", by=["scope"])
    return both.select("scope", F.col("year").cast("long").alias("year"), F.col("fitted").alias("fitted_age"), F.col("n").alias("rows"))


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

LAUREATE_SEX_COUNTS_SQL = """
SELECT sex, count(*) AS winners FROM laureates WHERE sex IS NOT NULL GROUP BY sex
"""

TOP_BIRTH_COUNTRIES_SQL = """
WITH c AS (
    SELECT trim(birth_country) AS birth_country, count(*) AS winners
    FROM laureates WHERE birth_country IS NOT NULL GROUP BY trim(birth_country)
)
SELECT CAST(row_number() OVER (ORDER BY winners DESC, birth_country) AS INTEGER) AS rank, birth_country, winners
FROM c ORDER BY rank LIMIT 10
"""

DOMINANT_COUNTRY_SHARE_BY_DECADE_SQL = """
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade,
       avg(CASE WHEN trim(birth_country) = 'United Boix' THEN 1.0 ELSE 0.0 END) AS share,
       count(*) AS winners
FROM laureates GROUP BY 1
"""

FEMALE_SHARE_BY_DECADE_CATEGORY_SQL = """
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, category,
       avg(CASE WHEN sex = 'Female' THEN 1.0 ELSE 0.0 END) AS share, count(*) AS winners
FROM laureates GROUP BY 1, 2
"""

FIRST_FEMALE_WINNERS_SQL = """
SELECT DISTINCT laureate_id, year, category, full_name FROM laureates
WHERE sex = 'Female' AND year = (SELECT min(year) FROM laureates WHERE sex = 'Female')
"""

REPEAT_WINNERS_SQL = """
SELECT full_name, laureate_id, year, category, prize_share, organization_name FROM laureates
WHERE full_name IN (SELECT full_name FROM laureates GROUP BY full_name HAVING count(*) >= 2)
"""

AGES_SQL = """
WITH a AS (
    SELECT laureate_id, year, category, full_name,
           CAST(year - year(CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE)) AS BIGINT) AS age,
           row_number() OVER (PARTITION BY laureate_id, year, category ORDER BY full_name) AS rn
    FROM laureates WHERE try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL
), ages AS (SELECT laureate_id, year, category, full_name, age FROM a WHERE rn = 1)
"""

LAUREATE_AGE_AT_AWARD_SQL = AGES_SQL + "SELECT * FROM ages"

OLDEST_YOUNGEST_WINNERS_SQL = AGES_SQL + """
SELECT * FROM (SELECT 'oldest' AS which, laureate_id, full_name, year, category, age FROM ages
               ORDER BY age DESC, year, laureate_id, category LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'youngest', laureate_id, full_name, year, category, age FROM ages
               ORDER BY age, year, laureate_id, category LIMIT 1)
"""
