"""Laws of the forecast's checks: successive periods, feature groups, drift alerts and next-day predictions."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vellum.plans import price_features as PF


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_newest_features_need_the_end_of_a_series_only(spark, monkeypatch):
    """60 days, some without a price or volume: the newest priced day has the features that the whole series gives it."""
    price, volume = "if(id % 7 = 3 or id > 57, null, 10d + id * id % 11) price", "if(id % 13 = 5, null, 5d + id % 9) volume"
    rows = spark.range(60).selectExpr("'coin' coin_id", "date_add(date'2024-01-01', int(id)) price_date", price, volume, "1d market_cap")
    monkeypatch.setattr(PF, "series_rows", lambda *_: rows)
    tables = os.path.join(data_root(), "sf0.001")
    newest = lambda table: table.filter("price is not null").orderBy(F.desc("price_date")).select(PF.feature_columns(PF.FEATURE_GROUPS)).first()
    assert PF.recent_rows(rows).count() < 45
    assert list(newest(PF.feature_table(spark, tables, PF.recent_rows))) == pytest.approx(list(newest(PF.feature_table(spark, tables))))
