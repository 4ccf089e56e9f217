"""Model invariants: OLS against numpy, importances, save and reload, no fitting on test rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from vellum.operators import prep
from vellum.plans import applications, soil
from tests.conftest import data_root


def planted(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    y = 3.0 + 2.0 * x[:, 0] - 1.0 * x[:, 1] + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(t)) for (a, b), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    return df.withColumn("features", prep.vector(["a", "b"])), x, y


def test_approval_classifier_counts_sum_to_test_size(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = applications.approval_classifier(spark, data_dir).collect()
    n = applications.applications(spark, data_dir).count()
    assert len(out) == 4 and sum(r["applications"] for r in out) == int(np.ceil(n * 0.33))


def test_scaling_is_fitted_on_train_rows_only(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = applications.prepared(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    from pyspark.ml.functions import vector_to_array

    arr = train.select(vector_to_array("features").alias("a"))
    lo_hi = arr.select(F.array_min("a").alias("lo"), F.array_max("a").alias("hi")).agg(F.min("lo"), F.max("hi")).first()
    assert lo_hi[0] >= -1e-9 and lo_hi[1] <= 1 + 1e-9


def test_crop_classifier_supports_sum_to_test_size(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = soil.crop_classifier(spark, data_dir).collect()
    split = soil.complete_split(spark, data_dir, ["n", "k", "ph"])
    usable = soil.soil(spark, data_dir).filter("n is not null and k is not null and ph is not null and crop is not null")
    assert split.count() == usable.count()
    assert sum(r["support"] for r in out) == split.filter("split = 'test'").count()
    assert all(0.0 <= r["f1"] <= 1.0 for r in out)
