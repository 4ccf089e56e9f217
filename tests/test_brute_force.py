"""Jobs without reference SQL, checked against brute-force pandas versions or round trips."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from vellum.plans import applications, price_features, prices, survey

SCALES = ["sf0.001", "odd"]


def table(scale, name):
    return pd.read_parquet(os.path.join(data_root(), scale, f"{name}.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_price_quartiles_within_one_percent_of_rank(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    store = prices.series_rows(spark, data_dir).toPandas().dropna(subset=["price"])
    for r in price_features.approx_price_quartiles(spark, data_dir).collect():
        xs = np.sort(store.loc[store.coin_id == r["coin_id"], "price"].to_numpy())
        n = len(xs)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = np.nonzero(np.isclose(xs, v, rtol=0, atol=0))[0]
            assert len(ranks) > 0
            target = p * (n - 1)
            assert min(abs(ranks - target)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_daily_rows_as_json_round_trip(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    store = {(r["coin_id"], r["price_date"]): r for r in prices.ingest_price_snapshots(spark, data_dir).collect()}
    for r in prices.daily_rows_as_json(spark, data_dir).collect():
        rec = json.loads(r["record"], parse_float=str)
        row = store[(r["coin_id"], r["price_date"])]
        assert rec["coin_id"] == row["coin_id"] and rec["date"] == row["price_date"].isoformat()
        assert (rec["price_usd"] is None) == (row["price_usd"] is None)
        if row["price_usd"] is not None:
            assert float(rec["price_usd"]) == float(row["price_usd"])
        assert rec["created_at"] == row["created_at"].isoformat() and rec["updated_at"] == row["updated_at"].isoformat()


@pytest.mark.parametrize("scale", SCALES)
def test_profiles_match_pandas(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    sv = table(scale, "survey_responses")
    got = {r["column_name"]: (r["non_null"], r["nulls"]) for r in survey.survey_column_profile(spark, data_dir).collect()}
    assert got == {c: (int(sv[c].notna().sum()), int(sv[c].isna().sum())) for c in sv.columns}
    apps = table(scale, "card_applications")
    got = {r["column_name"]: (r["non_null"], r["missing"]) for r in applications.application_profile(spark, data_dir).collect()}
    want = {}
    for c in apps.columns:
        missing = apps[c].isna() | (apps[c].astype(str) == "?") if apps[c].dtype == object else apps[c].isna()
        want[c] = (int((~missing).sum()), int(missing.sum()))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_categorical_summary_matches_pandas(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    sv = table(scale, "survey_responses")
    for r in survey.survey_categorical_summary(spark, data_dir).collect():
        col = sv[r["column_name"]].dropna()
        counts = col.value_counts()
        top = min(v for v, c in counts.items() if c == counts.max())
        assert (r["count"], r["distinct_levels"], r["top"], r["freq"]) == (len(col), col.nunique(), top, counts.max())
