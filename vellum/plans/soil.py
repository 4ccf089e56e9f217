"""Soil measurements and the crop that suits them: counts, correlations, classifiers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import models as M
from vellum.operators import prep
from vellum.operators.profile import correlation_matrix
from vellum.sources.tables import read_table

FEATURES = ["n", "p", "k", "ph"]
ID = "sample_id"
SEED = 42


def soil(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "soil_measures")


def crop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per crop; the row count is the number of distinct crops."""
    return soil(spark, data_dir).filter(F.col("crop").isNotNull()).groupBy("crop").agg(F.count(F.lit(1)).alias("samples"))


def soil_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurements."""
    return correlation_matrix(soil(spark, data_dir), FEATURES)


def complete_split(spark: SparkSession, data_dir: str, features: list[str], test_fraction: float = 0.2) -> DataFrame:
    """Samples with a crop and all of ``features``, split into ``train`` and ``test``."""
    rows = soil(spark, data_dir).dropna(subset=[*features, "crop"])
    return prep.hash_split(rows, ID, test_fraction, SEED)


def _fit_multinomial(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Fit L2 softmax regression (C = 1, up to 2000 iterations) on string labels.

    Returns the scored test rows with the predicted label text in ``predicted_crop``.
    """
    indexer = StringIndexer(inputCol="crop", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    fit_rows = indexer.transform(train.withColumn("features", prep.vector(features)))
    est = M.logistic_regression(fit_rows.count(), C=1.0, max_iter=2000, family="multinomial")
    model = est.fit(fit_rows)
    scored = model.transform(test.withColumn("features", prep.vector(features)))
    back = IndexToString(inputCol="prediction", outputCol="predicted_crop", labels=indexer.labels)
    return back.transform(scored)


def crop_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 on test rows of a single-feature model per measurement, ranked."""
    rows = complete_split(spark, data_dir, FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    def screen(f):
        scored = _fit_multinomial(train, test, [f])
        return f, float(M.weighted_f1(scored, "crop", "predicted_crop").first()[0] or 0.0)

    # One independent fit per measurement, submitted side by side.
    with ThreadPoolExecutor(max_workers=len(FEATURES)) as pool:
        out = list(pool.map(screen, FEATURES))
    rows.unpersist()
    df = spark.createDataFrame(out, "feature string, weighted_f1 double")
    return M.ranked(df, [], [F.col("weighted_f1").desc(), F.col("feature")])


def crop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crop support, precision, recall and F1 of a model on n, k and ph."""
    features = ["n", "k", "ph"]
    rows = complete_split(spark, data_dir, features)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    scored = _fit_multinomial(train, test, features)
    q = M.per_class_quality(scored, "crop", "predicted_crop")
    return q.select(F.col("cls").alias("crop"), "support", "precision", "recall", "f1")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

CROP_COUNTS_SQL = """
SELECT crop, count(*) AS samples FROM soil_measures WHERE crop IS NOT NULL GROUP BY crop
"""

SOIL_CORRELATION_SQL = """
WITH pairs AS (
    SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
    FROM (SELECT sample_id, unnest(['n', 'p', 'k', 'ph']) AS name, unnest([n, p, k, ph]) AS v FROM soil_measures) a
    JOIN (SELECT sample_id, unnest(['n', 'p', 'k', 'ph']) AS name, unnest([n, p, k, ph]) AS v FROM soil_measures) b
      USING (sample_id)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
)
SELECT col_a, col_b,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY col_a, col_b
"""
