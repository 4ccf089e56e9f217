"""Feeding the price store from tables of any layout. All documents are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vellum.functions.json_fields import parse_json_or_null
from vellum.functions.text import clean_numeric
from vellum.plans import applications, events, laureates, prices, soil
from vellum.sources.price_store import PriceStore, mean_half_up
from vellum.streaming.ingest import LANDED_SCHEMA, in_batch_order


def landed_file(spark, folder, name, batch, price, coins=("alpha", "beta")):
    """Write one Parquet file of landed documents to ``folder``."""
    rows = [
        (f"landing/{coin}_{batch:02d}-01-2024.json", batch, dt.datetime(2024, 2, batch), json.dumps({"market_data": {"current_price": {"usd": price}}}))
        for coin in coins
    ]
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, LANDED_SCHEMA).toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us")


def stored_prices(df):
    return sorted((r.coin_id, r.price_date.day, float(r.price_usd)) for r in df.collect())


def test_store_follows_a_folder_of_files(spark, scratch, monkeypatch):
    table = f"{scratch}/coin_snapshots.parquet"
    landed_file(spark, table, "part-0", 1, 1.5)
    landed_file(spark, table, "part-1", 2, 2.5)
    want = [(coin, day, day + 0.5) for coin in ("alpha", "beta") for day in (1, 2)]
    assert stored_prices(prices.ingest_price_snapshots(spark, scratch)) == want
    assert stored_prices(prices.stream_price_ingest(spark, scratch)) == want

    merged = []
    upsert = PriceStore.upsert
    monkeypatch.setattr(PriceStore, "upsert", lambda self, rows: merged.append(rows.count()) or upsert(self, rows))
    landed_file(spark, f"{table}/year=2024/month=1", "part-2", 3, 3.5)
    assert len(stored_prices(prices.ingest_price_snapshots(spark, scratch))) == 6
    assert merged == [2]  # only the new file is parsed
    assert len(stored_prices(prices.stream_price_ingest(spark, scratch))) == 6

    landed_file(spark, table, "part-1", 2, 9.25, coins=("alpha",))
    got = stored_prices(prices.ingest_price_snapshots(spark, scratch))
    assert got == [("alpha", 1, 1.5), ("alpha", 2, 9.25), ("alpha", 3, 3.5), ("beta", 1, 1.5), ("beta", 3, 3.5)]


def test_stream_reads_only_new_files_and_starts_again_when_one_changed(spark, scratch, monkeypatch):
    table, read = f"{scratch}/coin_snapshots.parquet", []
    upsert = PriceStore.upsert
    monkeypatch.setattr(PriceStore, "upsert", lambda self, rows: read.append(sorted({r.batch_id for r in rows.collect()})) or upsert(self, rows))
    for batch in (1, 2):
        landed_file(spark, table, f"part-{batch}", batch, batch + 0.5)
    assert len(stored_prices(prices.stream_price_ingest(spark, scratch))) == 4
    landed_file(spark, table, "part-3", 3, 3.5)
    assert len(stored_prices(prices.stream_price_ingest(spark, scratch))) == 6
    prices.stream_price_ingest(spark, scratch)
    assert read == [[1, 2], [3]]

    landed_file(spark, table, "part-2", 2, 9.25, coins=("alpha",))
    assert ("alpha", 2, 9.25) in stored_prices(prices.stream_price_ingest(spark, scratch))
    os.remove(f"{table}/part-3.parquet")
    want = [("alpha", 1, 1.5), ("alpha", 2, 9.25), ("beta", 1, 1.5)]
    assert stored_prices(prices.stream_price_ingest(spark, scratch)) == stored_prices(prices.ingest_price_snapshots(spark, scratch)) == want


def test_landed_files_may_have_any_name(spark, scratch):
    table = f"{scratch}/coin_snapshots.parquet"
    landed_file(spark, table, "part-0", 1, 1.5)
    for name in ("delivery 7%.snappy", "part-1"):
        landed_file(spark, table, "new", 2 + len(name) % 2, 2.5, coins=(name[:4],))
        os.rename(f"{table}/new.parquet", f"{table}/{name}")
    want = spark.read.parquet(table).count()
    assert prices.ingest_price_snapshots(spark, scratch).count() == prices.stream_price_ingest(spark, scratch).count() == want == 4


def test_pieces_of_a_stream_follow_batch_ids(spark):
    rows = spark.createDataFrame([(b, i) for b, n in ((3, 4), (1, 2), (None, 1), (2, 2), (9, 1)) for i in range(n)], "batch_id long, i int")
    pieces = [sorted((r.batch_id or 0 for r in piece.collect())) for piece in in_batch_order(rows, most=3)]
    assert pieces == [[0, 1, 1], [2, 2], [3, 3, 3, 3], [9]]
    assert [piece.count() for piece in in_batch_order(rows)] == [10] and list(in_batch_order(rows.limit(0))) == []


def test_an_interrupted_merge_is_repaired(spark, scratch, monkeypatch):
    landed_file(spark, f"{scratch}/coin_snapshots.parquet", "part-0", 1, 1.5)
    with monkeypatch.context() as stopped:
        stopped.setattr("vellum.sources.price_store.monthly_rollup", lambda daily: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            prices.refresh_monthly_rollup(spark, scratch)
    assert prices.refresh_monthly_rollup(spark, scratch).count() == 2


def test_only_whole_json_documents_are_valid(spark):
    good = ['{"a": 1}', ' {"a": [1, 2]}\n', "[1]", "3"]
    bad = ['{"a": 1} <html>', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}, 2', '{} , "~end~"', '{"a": 1', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select("text", parse_json_or_null(F.col("text")).isNotNull().alias("valid"))
    assert [r.valid for r in rows.collect()] == [True] * len(good) + [False] * len(bad)


def test_repeated_keys_are_accepted(spark, scratch):
    twice = '{"market_data": {"current_price": {"usd": 1, "usd": 2}}}'
    store = PriceStore(spark, f"{scratch}/store")
    store.upsert(spark.createDataFrame([("x/coin_01-01-2024.json", 1, dt.datetime(2024, 1, 2), twice)], LANDED_SCHEMA))
    assert stored_prices(store.daily()) == [("coin", 1, 2.0)] and store.quarantine().count() == 0


def test_means_of_negative_amounts_round_away_from_zero(spark):
    rows = spark.createDataFrame([("-0.00000003", 2), ("0.00000003", 2), ("-0.00000004", 3), (None, 0)], "total string, n long")
    means = rows.select(mean_half_up(F.col("total").cast("decimal(20, 8)"), F.col("n")).alias("mean"))
    assert [r.mean and round(float(r.mean) * 1e8) for r in means.collect()] == [-2, 2, -1, None]


def test_numbers_with_a_type_letter_are_no_numbers(spark):
    rows = spark.createDataFrame([("10d",), ("1f",), ("1,000+",), ("$2.5",), ("1e3",), (None,)], "text string")
    assert [r[0] for r in rows.select(clean_numeric(F.col("text"))).collect()] == [None, None, 1000.0, 2.5, 1000.0, None]


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_text_that_only_looks_like_a_number_is_missing(spark, scratch):
    texts = ["1.5", " 2.5\t", "nan", "10d", "NaN", "Infinity", "?", None]
    rows = [(i, "a", text, 1.0, "u", "g", "c", "bb", 1.0, "t", "t", 1, "f", "g", "00001", 0, "+") for i, text in enumerate(texts)]
    names = ["application_id", *(f"c{i}" for i in range(16))]
    kinds = {"application_id": "long", "c2": "double", "c7": "double", "c10": "long", "c14": "long"}
    write(spark.createDataFrame(rows, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)), scratch, "card_applications")
    summary = {r[0]: r for r in applications.application_numeric_summary(spark, scratch).collect()}["c1"].asDict()
    assert [v for v in summary.values() if isinstance(v, int)] == [2] and summary["mean"] == 2.0 and summary["max"] == 2.5


def test_birth_countries_lose_white_space_of_any_kind(spark, scratch):
    write(spark.createDataFrame([("\tNorland\n",), ("Norland ",), (" Norland",), (None,)], "birth_country string"), scratch, "laureates")
    assert [tuple(r) for r in laureates.top_birth_countries(spark, scratch).collect()] == [(1, "Norland", 3)]


def test_an_event_delivered_twice_counts_once(spark, scratch):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, 7, at(1), "purchase", 60.0)] * 2 + [(2, 7, at(2), "error", 10.0), (3, 8, at(1), "purchase", 100.0)]
    write(spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string, value double"), scratch, "events")
    assert sorted(r.balance for r in events.floored_event_balance(spark, scratch).collect()) == [50.0, 60.0, 100.0]
    assert tuple(events.balance_target_share(spark, scratch).first()) == (2, 0.5)


def test_crop_samples_need_only_the_features_in_use(spark, scratch):
    rows = [(1, 1.0, None, 2.0, 6.5, "rice"), (2, None, 1.0, 2.0, 6.5, "rice"), (3, 1.0, 1.0, 2.0, 6.5, None), (4, 1.0, 1.0, 2.0, 6.5, "rice")]
    write(spark.createDataFrame(rows, "sample_id long, n double, p double, k double, ph double, crop string"), scratch, "soil_measures")
    kept = lambda features: sorted(r.sample_id for r in soil.complete_split(spark, scratch, features).collect())
    assert kept(["n", "k", "ph"]) == [1, 4] and kept(soil.FEATURES) == [4]
