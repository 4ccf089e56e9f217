"""A general social survey: profiling, recoded categories, cross-tabulations, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import categorical as C
from vellum.operators import charts
from vellum.operators.profile import column_profile, describe_categorical, group_shares
from vellum.sources.tables import read_table

# Employment levels collapsed into two.
LABOR_RECODE = {
    "WORKING FULLTIME": "EMPLOYED",
    "WORKING PARTTIME": "EMPLOYED",
    "UNEMPL, LAID OFF": "UNEMPLOYED",
    "TEMP NOT WORKING": "UNEMPLOYED",
}
# Education collapsed into two levels; any other value (DK included) is missing.
DEGREE_RECODE = {
    "LT HIGH SCHOOL": "HIGH SCHOOL",
    "HIGH SCHOOL": "HIGH SCHOOL",
    "JUNIOR COLLEGE": "COLLEGE/UNIVERSITY",
    "BACHELOR": "COLLEGE/UNIVERSITY",
    "GRADUATE": "COLLEGE/UNIVERSITY",
}
DEGREE_LEVELS = ["HIGH SCHOOL", "COLLEGE/UNIVERSITY"]
# Spending opinions in order; DK and IAP are non-answers.
OPINION_LEVELS = ["TOO LITTLE", "ABOUT RIGHT", "TOO MUCH"]
OPINION_COLUMNS = ["environment", "law_enforcement", "drugs"]
NON_ANSWERS = ["DK", "IAP"]
# Survey decades as (lo, hi] intervals of the year.
DECADE_BINS = [
    (1970, 1979, "1970s"),
    (1979, 1989, "1980s"),
    (1989, 1999, "1990s"),
    (1999, 2009, "2000s"),
    (2009, 2019, "2010s"),
]


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts of every column."""
    return column_profile(survey(spark, data_dir)).withColumnRenamed("missing", "nulls")


def survey_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct levels, most frequent level and its frequency per text column."""
    df = survey(spark, data_dir)
    return describe_categorical(df, C.string_columns(df))


def survey_level_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted codes of every text column's levels."""
    df = survey(spark, data_dir)
    return C.level_dictionary(df, C.string_columns(df))


def survey_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the answers to every two questions go together; non-answers don't count."""
    df = survey(spark, data_dir)
    questions = C.string_columns(df)
    return C.associations(df.select(*(F.when(~F.col(c).isin(*NON_ANSWERS), F.col(c)).alias(c) for c in questions)), questions)


def labor(col: str = "labor_status") -> F.Column:
    return C.recode(F.col(col), LABOR_RECODE)


def labor_status_recoded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per collapsed labour status; NULL left out."""
    rows = survey(spark, data_dir).select(labor().alias("labor_status")).filter(F.col("labor_status").isNotNull())
    return rows.groupBy("labor_status").agg(F.count(F.lit(1)).alias("respondents"))


def opinion_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per ordered opinion level of the three spending questions, zeros kept."""
    df = survey(spark, data_dir)
    cols = {c: C.order_levels(F.col(c), OPINION_LEVELS)[0] for c in OPINION_COLUMNS}
    return C.level_counts(df, cols, OPINION_LEVELS, "respondents")


def degree_law_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey(spark, data_dir)
    degree = C.recode(F.col("degree"), DEGREE_RECODE, others="null")
    law = C.order_levels(F.col("law_enforcement"), OPINION_LEVELS)[0]
    return C.crosstab(df, degree, law, DEGREE_LEVELS, OPINION_LEVELS, ("degree", "law_enforcement"), "respondents")


def degree_law_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed education by law-enforcement opinion, 2 x 3 cells, zeros filled."""
    return degree_law_cells(spark, data_dir)


def degree_law_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint, conditional and marginal shares of the education-by-opinion cells."""
    return charts.mosaic_shares(degree_law_cells(spark, data_dir), "degree", "law_enforcement", "respondents")


def household_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and mean household size per survey decade, all five decades listed."""
    df = survey(spark, data_dir).withColumn("_decade", C.bin_intervals(F.col("year"), DECADE_BINS))
    aggs = []
    for i, (_, _, label) in enumerate(DECADE_BINS):
        inside = F.col("_decade") == F.lit(label)
        aggs += [F.count_if(inside).alias(f"n{i}"), F.avg(F.when(inside, F.col("household_size"))).alias(f"m{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(label).alias("decade"), F.col(f"n{i}").alias("respondents"), F.col(f"m{i}").alias("mean_household_size"))
        for i, (_, _, label) in enumerate(DECADE_BINS)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def age_box_by_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age per collapsed labour status."""
    rows = survey(spark, data_dir).select(labor().alias("labor_status"), "age").dropna()
    return charts.box_stats(rows, ["labor_status"], "age")


def marital_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each marital status among a year's respondents with a status."""
    return group_shares(survey(spark, data_dir), ["year"], "marital_status", "respondents")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

LABOR_STATUS_RECODED_COUNTS_SQL = """
SELECT CASE WHEN labor_status IN ('WORKING FULLTIME', 'WORKING PARTTIME') THEN 'EMPLOYED'
            WHEN labor_status IN ('UNEMPL, LAID OFF', 'TEMP NOT WORKING') THEN 'UNEMPLOYED'
            ELSE labor_status END AS labor_status,
       count(*) AS respondents
FROM survey_responses WHERE labor_status IS NOT NULL GROUP BY 1
"""

OPINION_LEVEL_COUNTS_SQL = """
WITH long AS (
    SELECT 'environment' AS column_name, environment AS v FROM survey_responses
    UNION ALL SELECT 'law_enforcement', law_enforcement FROM survey_responses
    UNION ALL SELECT 'drugs', drugs FROM survey_responses
), levels AS (SELECT * FROM (VALUES ('TOO LITTLE', 1), ('ABOUT RIGHT', 2), ('TOO MUCH', 3)) t(level, level_rank)),
cols AS (SELECT * FROM (VALUES ('environment'), ('law_enforcement'), ('drugs')) t(column_name))
SELECT c.column_name, l.level, CAST(l.level_rank AS INTEGER) AS level_rank,
       (SELECT count(*) FROM long WHERE long.column_name = c.column_name AND long.v = l.level) AS respondents
FROM cols c CROSS JOIN levels l
"""

DEGREE_LAW_CELLS_SQL = """
WITH r AS (
    SELECT CASE WHEN degree IN ('LT HIGH SCHOOL', 'HIGH SCHOOL') THEN 'HIGH SCHOOL'
                WHEN degree IN ('JUNIOR COLLEGE', 'BACHELOR', 'GRADUATE') THEN 'COLLEGE/UNIVERSITY' END AS degree,
           CASE WHEN law_enforcement IN ('TOO LITTLE', 'ABOUT RIGHT', 'TOO MUCH') THEN law_enforcement END AS law
    FROM survey_responses
), d AS (SELECT * FROM (VALUES ('HIGH SCHOOL'), ('COLLEGE/UNIVERSITY')) t(degree)),
l AS (SELECT * FROM (VALUES ('TOO LITTLE'), ('ABOUT RIGHT'), ('TOO MUCH')) t(law_enforcement)),
cells AS (
    SELECT d.degree, l.law_enforcement,
           (SELECT count(*) FROM r WHERE r.degree = d.degree AND r.law = l.law_enforcement) AS respondents
    FROM d CROSS JOIN l
)
"""

DEGREE_LAW_CROSSTAB_SQL = DEGREE_LAW_CELLS_SQL + "SELECT * FROM cells"

DEGREE_LAW_MOSAIC_SQL = DEGREE_LAW_CELLS_SQL + """
SELECT degree, law_enforcement, respondents,
       respondents / NULLIF(sum(respondents) OVER (), 0) AS joint_share,
       respondents / NULLIF(sum(respondents) OVER (PARTITION BY degree), 0) AS conditional_share,
       sum(respondents) OVER (PARTITION BY degree) / NULLIF(sum(respondents) OVER (), 0) AS degree_share
FROM cells
"""

HOUSEHOLD_BY_DECADE_SQL = """
WITH bins AS (
    SELECT * FROM (VALUES (1970, 1979, '1970s'), (1979, 1989, '1980s'), (1989, 1999, '1990s'),
                          (1999, 2009, '2000s'), (2009, 2019, '2010s')) t(lo, hi, decade)
)
SELECT b.decade, count(s.year) AS respondents, avg(s.household_size) AS mean_household_size
FROM bins b LEFT JOIN survey_responses s ON s.year > b.lo AND s.year <= b.hi
GROUP BY b.decade
"""

MARITAL_SHARES_BY_YEAR_SQL = """
SELECT year, marital_status, count(*) AS respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM survey_responses WHERE marital_status IS NOT NULL GROUP BY year, marital_status
"""

SURVEY_LEVEL_DICTIONARY_SQL = """
WITH long AS (
    SELECT DISTINCT column_name, level FROM (
        SELECT 'labor_status' AS column_name, labor_status AS level FROM survey_responses
        UNION ALL SELECT 'self_employed', self_employed FROM survey_responses
        UNION ALL SELECT 'marital_status', marital_status FROM survey_responses
        UNION ALL SELECT 'degree', degree FROM survey_responses
        UNION ALL SELECT 'environment', environment FROM survey_responses
        UNION ALL SELECT 'law_enforcement', law_enforcement FROM survey_responses
        UNION ALL SELECT 'drugs', drugs FROM survey_responses
    ) WHERE level IS NOT NULL
)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") - 1 AS INTEGER) AS code
FROM long
"""

AGE_BOX_BY_LABOR_SQL = """
WITH r AS (
    SELECT CASE WHEN labor_status IN ('WORKING FULLTIME', 'WORKING PARTTIME') THEN 'EMPLOYED'
                WHEN labor_status IN ('UNEMPL, LAID OFF', 'TEMP NOT WORKING') THEN 'UNEMPLOYED'
                ELSE labor_status END AS g, age AS v
    FROM survey_responses WHERE labor_status IS NOT NULL AND age IS NOT NULL
), q AS (
    SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM r GROUP BY g
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.g AS labor_status, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN r.v >= f.lf THEN r.v END) AS lower_whisker,
       max(CASE WHEN r.v <= f.uf THEN r.v END) AS upper_whisker,
       count(*) FILTER (WHERE r.v < f.lf OR r.v > f.uf) AS outliers
FROM f JOIN r ON r.g = f.g GROUP BY ALL
"""
