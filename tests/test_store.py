"""The versioned price store, its upsert, replay safety, streaming ingest and export.

The landed documents here are made up for the test, including a truncated
document, a string price and a correction that lands in a later batch.
"""

import base64
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vellum.plans import prices
from vellum.sources.export import SnapshotExport
from vellum.sources.price_store import PriceStore
from vellum.streaming.ingest import LANDED_SCHEMA, run_ingest
from tests.conftest import data_root


def doc(coin, price, volume=1000.0, cap=5000.0):
    md = {"current_price": {"usd": price, "eur": 1.0}}
    if volume is not None:
        md["total_volume"] = {"usd": volume}
    if cap is not None:
        md["market_cap"] = {"usd": cap}
    return json.dumps({"id": coin, "market_data": md}, indent=2)


def ts(day, hour=1, month=1):
    return dt.datetime(2024, month, day, hour, 0, 0)


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def batch_one():
    return [
        ("landing/batch=000001/alpha-coin_01-01-2024.json", 1, ts(2), doc("alpha-coin", 10.123456785)),
        ("landing/batch=000001/alpha-coin_02-01-2024.json", 1, ts(3), doc("alpha-coin", 11.0)),
        ("landing/batch=000001/alpha-coin_02-01-2024.json", 1, ts(3), doc("alpha-coin", 11.0)),
        ("landing/batch=000001/beta_x_coin_01-01-2024.json", 1, ts(2), doc("beta_x_coin", "n/a", volume=None)),
        ("landing/batch=000001/gamma_01-01-2024.json", 1, ts(2), '{"id": "gamma", "market_da'),
        ("landing/batch=000001/delta_31-01-2024.json", 1, ts(2), doc("delta", None)),
    ]


def batch_two():
    return [
        ("landing/batch=000002/alpha-coin_01-01-2024.json", 2, ts(5), doc("alpha-coin", 12.0)),
        ("landing/batch=000002/alpha-coin_03-02-2024.json", 2, ts(5), doc("alpha-coin", 20.0)),
    ]


def rows_of(df):
    return sorted(tuple(r) for r in df.select("coin_id", "price_date", "price_usd", "volume_usd", "created_at", "updated_at").collect())


def test_upsert_parses_names_quarantines_and_keeps_latest(spark, scratch):
    store = PriceStore(spark, os.path.join(scratch, "store"))
    store.upsert(landed(spark, batch_one()))
    daily = {(r["coin_id"], r["price_date"]): r for r in store.daily().collect()}
    assert set(daily) == {
        ("alpha-coin", dt.date(2024, 1, 1)),
        ("alpha-coin", dt.date(2024, 1, 2)),
        ("beta_x_coin", dt.date(2024, 1, 1)),
        ("delta", dt.date(2024, 1, 31)),
    }
    assert str(daily[("alpha-coin", dt.date(2024, 1, 1))]["price_usd"]) == "10.12345679"
    assert daily[("beta_x_coin", dt.date(2024, 1, 1))]["price_usd"] is None
    assert daily[("beta_x_coin", dt.date(2024, 1, 1))]["volume_usd"] is None
    assert [r["path"] for r in store.quarantine().collect()] == ["landing/batch=000001/gamma_01-01-2024.json"]


def test_documents_are_stored_without_the_flags_of_the_quality_report(spark, scratch):
    store = PriceStore(spark, os.path.join(scratch, "store"))
    store.upsert(landed(spark, batch_one()))
    kept = set(spark.read.parquet(f"{store.root}/documents").columns)
    assert not kept & {"has_market_data", "price_present", "price_numeric", "volume_numeric"} and {"raw_json", "price_usd"} <= kept

    store.upsert(landed(spark, batch_two()))
    daily = {(r["coin_id"], r["price_date"]): r for r in store.daily().collect()}
    corrected = daily[("alpha-coin", dt.date(2024, 1, 1))]
    assert float(corrected["price_usd"]) == 12.0
    assert corrected["created_at"] == ts(2) and corrected["updated_at"] == ts(5)

    rollup = {(r["coin_id"], r["year"], r["month"]): r for r in store.rollup().collect()}
    jan = rollup[("alpha-coin", 2024, 1)]
    assert float(jan["avg_price"]) == 11.5 and jan["num_records"] == 2
    delta = rollup[("delta", 2024, 1)]
    assert delta["avg_price"] is None and delta["num_records"] == 0


def test_replay_changes_nothing(spark, scratch):
    store = PriceStore(spark, os.path.join(scratch, "store"))
    store.upsert(landed(spark, batch_one()))
    store.upsert(landed(spark, batch_two()))
    before = rows_of(store.daily())
    rollup_before = sorted(tuple(r) for r in store.rollup().collect())
    store.upsert(landed(spark, batch_one()))
    assert rows_of(store.daily()) == before
    assert sorted(tuple(r) for r in store.rollup().collect()) == rollup_before


def test_batches_in_any_order_give_the_same_store(spark, scratch):
    a = PriceStore(spark, os.path.join(scratch, "a"))
    a.upsert(landed(spark, batch_one()))
    a.upsert(landed(spark, batch_two()))
    b = PriceStore(spark, os.path.join(scratch, "b"))
    b.upsert(landed(spark, batch_two()))
    b.upsert(landed(spark, batch_one()))
    assert rows_of(a.daily()) == rows_of(b.daily())


def bytes_under(folder):
    return sum(os.path.getsize(os.path.join(place, name)) for place, _, names in os.walk(folder) for name in names)


def test_many_batches_write_about_as_much_as_one(spark, scratch):
    """Ten batches that each touch every month, with documents that do not compress."""
    batches = []
    for batch in range(10):
        days = [(coin, month, 1 + batch + 10 * (coin % 2)) for month in range(1, 7) for coin in range(20)]
        text = lambda price: doc("x", price)[:-1] + ', "note": "' + base64.b64encode(os.urandom(6000)).decode() + '"}'
        batches.append([(f"l/c{c}_{day:02d}-{month:02d}-2024.json", batch, ts(1 + batch, month=7), text(c + 0.5)) for c, month, day in days])
    one, many = PriceStore(spark, f"{scratch}/one"), PriceStore(spark, f"{scratch}/many")
    one.upsert(landed(spark, [row for rows in batches for row in rows]))
    for rows in batches:
        many.upsert(landed(spark, rows))
    assert rows_of(many.daily()) == rows_of(one.daily()) and one.daily().count() == 1200
    assert sorted(map(tuple, many.rollup().collect())) == sorted(map(tuple, one.rollup().collect()))
    assert bytes_under(many.root) < 1.5 * bytes_under(one.root)
    assert all(len(segments) <= 4 for segments in many.daily_table.segments().values())


def test_documents_belong_to_the_rows_that_won(spark, scratch):
    store = PriceStore(spark, f"{scratch}/store")
    assert store.with_documents(store.daily()).count() == 0
    for batch in (batch_one(), batch_two(), batch_one()):
        store.upsert(landed(spark, batch))
    rows = store.with_documents(store.daily()).collect()
    texts = {row[0].split("/")[-1]: row[3] for row in batch_one() + batch_two()}
    assert len(rows) == 5
    for r in rows:
        assert r.raw_json == texts[f"{r.coin_id}_{r.price_date:%d-%m-%Y}.json"]


def test_stream_restart_matches_batch_ingest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    landed(spark, batch_one()).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "ckpt")
    run_ingest(spark, landing, root, ckpt, files_per_trigger=1)
    landed(spark, batch_two()).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    store = run_ingest(spark, landing, root, ckpt, files_per_trigger=1)
    whole = PriceStore(spark, os.path.join(scratch, "whole"))
    whole.upsert(landed(spark, batch_one() + batch_two()))
    assert rows_of(store.daily()) == rows_of(whole.daily())
    # A third run finds nothing new and leaves the store as it is.
    again = run_ingest(spark, landing, root, ckpt, files_per_trigger=1)
    assert rows_of(again.daily()) == rows_of(whole.daily())


def test_export_rewrite_replaces_document(spark, scratch):
    export = SnapshotExport(spark, os.path.join(scratch, "export"))
    first = spark.createDataFrame([("a_b", dt.date(2024, 1, 5), "{}")], "coin_id string, price_date date, raw_json string")
    export.write(first)
    export.write(first.withColumn("raw_json", F.lit('{"v": 2}')))
    rows = export.read().collect()
    assert len(rows) == 1 and rows[0]["content"] == '{"v": 2}' and rows[0]["file_name"] == "a_b_05-01-2024.json"


def test_range_ingest_rejects_reversed_range(spark, scratch):
    with pytest.raises(ValueError):
        prices.ingest_range(spark, landed(spark, batch_one()), os.path.join(scratch, "r"), dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_quality_report_lists_all_issues(spark):
    out = {r["issue"]: r["files"] for r in prices.snapshot_quality_report(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert set(out) == {
        "invalid_json",
        "no_market_data",
        "price_missing",
        "price_not_numeric",
        "volume_missing",
        "repeated_delivery",
        "correction",
    }
    assert all(v >= 0 for v in out.values())


def test_flagship_history_prunes_months_and_pushes_coin_filter(spark):
    df = prices.flagship_price_history(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "aurelian-coin" in plan


def test_landed_files_are_read_whole_with_names(spark, scratch):
    from vellum.sources.snapshots import parse_landed, read_landed_files

    folder = os.path.join(scratch, "landing", "batch=000007")
    os.makedirs(folder)
    with open(os.path.join(folder, "omega_x_05-03-2024.json"), "w") as fh:
        fh.write(doc("omega_x", 3.5))
    with open(os.path.join(folder, "broken_05-03-2024.json"), "w") as fh:
        fh.write('{"id": "broken", "market_data": {')
    parsed = {r["coin_id"]: r for r in parse_landed(read_landed_files(spark, os.path.join(scratch, "landing"))).collect()}
    assert parsed["omega_x"]["valid"] and float(parsed["omega_x"]["price_usd"]) == 3.5
    assert parsed["omega_x"]["batch_id"] == 7 and parsed["omega_x"]["price_date"] == dt.date(2024, 3, 5)
    assert not parsed["broken"]["valid"]


def test_load_series_modes(spark, scratch):
    store = PriceStore(spark, os.path.join(scratch, "store"))
    store.upsert(landed(spark, batch_one() + batch_two()))
    everything = prices.load_series(store, days=None).count()
    assert everything == 5
    ranged = prices.load_series(store, start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 31)).collect()
    assert sorted(r["price_date"].day for r in ranged) == [2, 31]
    recent = prices.load_series(store, days=30).collect()
    assert {r["price_date"] for r in recent} == {dt.date(2024, 1, 31), dt.date(2024, 2, 3)}
    alpha = prices.load_series(store, keys=["alpha-coin"], days=None).count()
    assert alpha == 3


def test_racing_writers_never_mix_files(spark, scratch):
    from pyspark.sql import types as T

    from vellum.sources.versioned import ConcurrentWriteError, VersionedTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("part", T.StringType())])
    root = os.path.join(scratch, "table")
    first = VersionedTable(spark, root, "part", schema)
    second = VersionedTable(spark, root, "part", schema)
    # Both writers see version 0; the second one publishes after the first.
    second_manifest = second.manifest()
    first.replace_partitions(spark.createDataFrame([("a", "p1")], schema), ["p1"])
    second.manifest = lambda: second_manifest
    with pytest.raises(ConcurrentWriteError):
        second.replace_partitions(spark.createDataFrame([("b", "p1")], schema), ["p1"])
    assert [r["k"] for r in VersionedTable(spark, root, "part", schema).read().collect()] == ["a"]


def test_json_file_stream_resumes_after_stop(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "batch=000001"))
    os.makedirs(os.path.join(landing, "batch=000002"))
    with open(os.path.join(landing, "batch=000001", "alpha-coin_01-01-2024.json"), "w") as fh:
        fh.write(doc("alpha-coin", 10.0))
    root, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    store = run_ingest(spark, landing, root, ckpt, source="json", files_per_trigger=1)
    assert [float(r["price_usd"]) for r in store.daily().collect()] == [10.0]
    # A correction lands later under a new batch folder; the restarted stream picks it up.
    path = os.path.join(landing, "batch=000002", "alpha-coin_01-01-2024.json")
    with open(path, "w") as fh:
        fh.write(doc("alpha-coin", 12.5))
    os.utime(path, (dt.datetime(2030, 1, 1).timestamp(),) * 2)
    store = run_ingest(spark, landing, root, ckpt, source="json", files_per_trigger=1)
    rows = store.daily().collect()
    assert len(rows) == 1 and float(rows[0]["price_usd"]) == 12.5 and rows[0]["batch_id"] == 2


def test_request_exports_union_by_name(spark, scratch):
    from vellum.sources.tables import read_exports

    folder = os.path.join(scratch, "pull_requests.parquet")
    spark.createDataFrame([(1, "a", "2013-06-25T09:41:32Z")], "pid long, user string, date string").write.parquet(
        os.path.join(folder, "export1")
    )
    spark.createDataFrame([("2014-01-01 00:00:00+00:00", 2, "b"), ("2013-06-25T09:41:32Z", 1, "a")], "date string, pid long, user string").write.parquet(
        os.path.join(folder, "export2")
    )
    rows = sorted(tuple(r) for r in read_exports(spark, scratch, "pull_requests").select("pid", "user", "date").collect())
    assert rows == [(1, "a", "2013-06-25T09:41:32Z"), (1, "a", "2013-06-25T09:41:32Z"), (2, "b", "2014-01-01 00:00:00+00:00")]
