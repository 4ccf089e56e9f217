"""Card applications: profiling and an approval classifier.

The export has positional columns ``c0..c15``; ``?`` marks a missing value and
``c15`` is the label (``+`` approved, ``-`` denied). ``c1`` and ``c13`` hold
numbers as text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import models as M
from vellum.operators import prep
from vellum.operators.categorical import label_encode
from vellum.operators.profile import column_profile, describe_numeric
from vellum.session import checkpoint_root
from vellum.sources.tables import read_headerless, read_positional

LABEL = "c15"
ID = "application_id"
SENTINEL_COLS = ["c0", "c1", "c3", "c4", "c5", "c6", "c13"]
TEXT_NUMBERS = ["c1", "c13"]
SEED = 42


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header-less export, columns taken by position: the id, then ``c0..c15``."""
    return read_positional(spark, data_dir, "card_applications", [ID, *[f"c{i}" for i in range(16)]])


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """``?`` turned into NULL and numeric text columns cast to double."""
    df = applications(spark, data_dir)
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != LABEL]
    df = prep.sentinel_to_null(df, text_cols)
    return df.withColumns({c: plain_number(F.col(c)) for c in TEXT_NUMBERS})


def plain_number(text: Column) -> Column:
    """A plain decimal number with or without blanks around it; NULL for anything else, such as ``nan`` or ``10d``."""
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(bare.rlike(r"^[+-]?[0-9]+([.][0-9]+)?$"), bare.try_cast("double"))


def application_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type, present and missing counts per column; ``?`` counts as missing."""
    df = applications(spark, data_dir)
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return column_profile(df, {c: ["?"] for c in text_cols})


def application_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the numeric fields."""
    df = cleaned(spark, data_dir)
    return describe_numeric(df, ["c1", "c2", "c7", "c10", "c14"])


def approval_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of approved and denied applications."""
    df = applications(spark, data_dir)
    counts = df.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("applications"))
    from pyspark.sql import Window

    # The window runs over the one-row-per-label result.
    return counts.withColumn("share", F.col("applications") / F.sum("applications").over(Window.partitionBy()))


def application_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``{col}_log = ln(1 + col)`` for the numeric fields that have no negative value."""
    df = applications(spark, data_dir).select(ID, "c2", "c7", "c10", "c14")
    return prep.log1p_columns(df, ["c2", "c7", "c10", "c14"])


FILE_SCHEMA = ", ".join(
    [f"{ID} long", *(f"c{i} {dict(c2='double', c7='double', c10='long', c14='long').get(f'c{i}', 'string')}" for i in range(16))]
)


def application_file(spark: SparkSession, path: str) -> DataFrame:
    """A header-less CSV export as a typed table whose categories are codes.

    ``?`` marks a missing value. ``c1`` and ``c13`` hold plain decimal numbers as text; anything
    else there is NULL. Every other text column becomes ``{col}_encoded``, where a missing value
    is the level ``nan``.
    """
    rows = read_headerless(spark, path, schema=FILE_SCHEMA, names=[ID, *(f"c{i}" for i in range(16))])
    text = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    rows = prep.sentinel_to_null(rows, text)
    rows = rows.withColumns({c: plain_number(F.col(c)) for c in TEXT_NUMBERS})
    coded = [c for c in text if c not in TEXT_NUMBERS]
    order = [ID, *(f"c{i}_encoded" if f"c{i}" in coded else f"c{i}" for i in range(16))]
    return label_encode(rows, coded).select(*order)


# -- classifier -------------------------------------------------------------------------------------


def prepared(spark: SparkSession, data_dir: str, test_fraction: float = 0.33) -> DataFrame:
    """Split, then impute, scale and one-hot encode with the statistics and levels of the training rows.

    Rows hold ``split``, ``label`` (1.0 for approved), the label text and the ``features`` vector:
    numbers scaled to 0..1, then a 0/1 place for each level of every text column.
    """
    df = prep.hash_split(cleaned(spark, data_dir), ID, test_fraction, SEED)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name not in (ID, LABEL, "split")}
    numeric = [c for c, kind in fields.items() if kind in ("double", "bigint", "int")]
    text = [c for c, kind in fields.items() if kind == "string"]
    train = df.filter("split = 'train'")
    df = prep.fill(df, prep.fit_means(train, numeric) | prep.fit_modes(train, text))
    train = df.filter("split = 'train'")
    df = prep.apply_minmax(df, prep.fit_minmax(train, numeric)).withColumn("numbers", prep.vector(numeric))
    df, sizes = prep.one_hot_vectors(df, train, text)
    rows = VectorAssembler(inputCols=["numbers", *(f"{c}_vector" for c in sizes)], outputCol="features").transform(df).select(
        ID, "split", F.col(LABEL).alias("label_text"), (F.col(LABEL) == "+").cast("double").alias("label"), "features"
    )
    # Models read the rows many times; stored rows carry none of the joins above into each fit.
    checkpoint_root(spark)
    return rows.checkpoint()


def _text_prediction(col: str) -> F.Column:
    return F.when(F.col(col) == 1.0, F.lit("+")).otherwise(F.lit("-"))


def approval_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix of an L2 logistic regression (C = 1)."""
    rows = prepared(spark, data_dir)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    model = M.logistic_regression(train.count(), C=1.0).fit(train)
    scored = model.transform(rows.filter(F.col("split") == "test")).withColumn("pred_text", _text_prediction("prediction"))
    return M.confusion_counts(scored, "label_text", "pred_text", ["+", "-"])


TOLS = [0.01, 0.001, 0.0001]
MAX_ITERS = [100, 150, 200]


def stratified_folds(df: DataFrame, label: str, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 0..folds-1, dealing each class's rows round-robin in seeded hash order.

    Positions within a class come from ``prep.ordered_rank``, which numbers rows
    per hash bucket, so a large class is not sorted in one task.
    """
    ranked = prep.ordered_rank(df, [label], ID, seed, out="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_pos")


def approval_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified accuracy over tol x max_iter; the best point refitted and tested.

    ``CrossValidator`` with a precomputed fold column fits the 45 fold models
    (several at a time); the best grid point, the highest mean accuracy with ties
    to the earlier point, is refitted on all training rows and scored on the
    held-out rows.
    """
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator

    rows = prepared(spark, data_dir)
    train = stratified_folds(rows.filter(F.col("split") == "train"), "label", 5).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.filter(F.col("split") == "test")
    n_train = train.count()
    est = M.logistic_regression(int(n_train * 4 / 5), C=1.0)
    points = [(t, i) for t in TOLS for i in MAX_ITERS]
    grid = ParamGridBuilder().addGrid(est.tol, TOLS).addGrid(est.maxIter, MAX_ITERS).build()
    # Keep the listed order of the grid points whatever order the builder produced.
    grid = sorted(grid, key=lambda pm: points.index((pm[est.tol], pm[est.maxIter])))
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label", predictionCol="prediction")
    cv = CrossValidator(
        estimator=est, estimatorParamMaps=grid, evaluator=evaluator, numFolds=5, foldCol="fold", parallelism=4, seed=SEED
    )
    cv_model = cv.fit(train)
    means = list(cv_model.avgMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    tol, it = points[best]
    model = M.logistic_regression(n_train, C=1.0, max_iter=it, tol=tol).fit(train)
    test_acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    train.unpersist()
    out = [(t, i, float(means[j]), j == best, test_acc if j == best else None) for j, (t, i) in enumerate(points)]
    return spark.createDataFrame(out, "tol double, max_iter int, mean_accuracy double, is_best boolean, test_accuracy double")


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above -------

APPLICATION_NUMERIC_SUMMARY_SQL = """
WITH long AS (
    SELECT 'c1' AS column_name, TRY_CAST(NULLIF(c1, '?') AS DOUBLE) AS v FROM card_applications
    UNION ALL SELECT 'c2', c2 FROM card_applications
    UNION ALL SELECT 'c7', c7 FROM card_applications
    UNION ALL SELECT 'c10', CAST(c10 AS DOUBLE) FROM card_applications
    UNION ALL SELECT 'c14', CAST(c14 AS DOUBLE) FROM card_applications
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
"""

APPROVAL_LABEL_BALANCE_SQL = """
SELECT c15 AS label, count(*) AS applications, count(*) / sum(count(*)) OVER () AS share
FROM card_applications GROUP BY c15
"""

APPLICATION_LOG_FEATURES_SQL = """
SELECT application_id, c2, c7, c10, c14,
       CASE WHEN (SELECT min(c2) FROM card_applications) >= 0 THEN ln(1 + c2) END AS c2_log,
       CASE WHEN (SELECT min(c7) FROM card_applications) >= 0 THEN ln(1 + c7) END AS c7_log,
       CASE WHEN (SELECT min(c10) FROM card_applications) >= 0 THEN ln(1 + c10) END AS c10_log,
       CASE WHEN (SELECT min(c14) FROM card_applications) >= 0 THEN ln(1 + c14) END AS c14_log
FROM card_applications
"""
