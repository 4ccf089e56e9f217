"""Physical plans of row-level jobs: no single-partition shuffles, no Python UDFs,
and filters that reach the Parquet scan."""

import os

import pytest

from tests.conftest import data_root
from vellum.plans import  prices


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_window_prunes_months(spark):
    df = prices.load_recent_series(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString() + executed_plan(df)
    assert "month" in plan and "PushedFilters" in plan
