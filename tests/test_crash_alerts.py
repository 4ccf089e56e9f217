"""Warnings of price falls against a recomputation of the whole store after every batch. All prices are made up for the test."""

import datetime as dt
import random
from fractions import Fraction

from tests.test_landing import landed_file
from tests.test_store import doc, landed
from vellum.plans import prices
from vellum.streaming.crash_alerts import warnings, watch_crashes


def made_up_deliveries(seed):
    """Landed prices with late files, corrections, withdrawn prices and repeated deliveries, by batch."""
    rng = random.Random(seed)
    rows = []
    for batch in range(1, 25):
        for coin in ("a", "b_c"):
            for _ in range(rng.randint(0, 4)):
                day = dt.date(2024, 1, 1) + dt.timedelta(days=min(40, max(0, batch + rng.randint(-8, 2))))
                price = rng.choice([None, "n/a", 0, 0.8, 1, 1, 0.64, 2.5, 0.3, 1.25])
                at = dt.datetime(2024, 3, max(1, batch - rng.randint(0, 1) * 3), rng.randint(0, 3))
                rows += [(f"l/{coin}_{day:%d-%m-%Y}.json", batch, at, doc(coin, price))] * rng.randint(1, 2)
    return rows


def plain_alerts(rows):
    """The store is built anew for every batch."""
    found = {}
    for batch in sorted({r[1] for r in rows}):
        store = {}
        for path, b, at, text in rows:
            if b <= batch:
                coin, _, day = path[2:-5].rpartition("_")
                key, value = (coin, dt.datetime.strptime(day, "%d-%m-%Y").date()), text.split('"usd": ')[1].split(",")[0]
                store[key] = max(store.get(key, (dt.datetime.min, 0, "")), (at, b, value))
        current = {}
        for coin in {k[0] for k in store}:
            series = sorted((day, Fraction(v[2])) for (c, day), v in store.items() if c == coin and v[2] not in ("null", '"n/a"'))
            for (_, earlier), (day, price) in zip(series, series[2:]):
                if earlier and 1 - price / earlier >= Fraction(1, 5):
                    current[coin, day] = float(1 - price / earlier)
        for key, fall in current.items():
            found.setdefault(key, [batch, fall, None])
        for key in found:
            found[key][2] = key not in current
    return {key: (batch, round(fall, 9), "High Risk" if fall >= 0.5 else "Medium Risk", gone) for key, (batch, fall, gone) in found.items()}


def alerts_of(df):
    return {(r.coin_id, r.price_date): (r.first_batch, round(r.first_fall, 9), r.level, r.withdrawn) for r in df.collect()}


def test_alerts_match_a_store_built_after_every_batch(spark, scratch):
    rows = made_up_deliveries(5)
    # The order of deliveries that landed at the same instant in one batch is open, so there are none that differ.
    rows = list({r[:3]: r for r in rows}.values())
    want = plain_alerts(rows)
    assert {v[3] for v in want.values()} == {True, False} and len(want) > 10

    landed(spark, rows).coalesce(1).write.parquet(f"{scratch}/whole")
    assert alerts_of(warnings(watch_crashes(spark, f"{scratch}/whole", f"{scratch}/one"))) == want

    # The same in parts, with stops between them, and with deliveries repeated.
    for low, high in ((1, 9), (10, 10), (11, 24)):
        part = [r for r in rows if low <= r[1] <= high]
        landed(spark, part + part[:5]).coalesce(1).write.parquet(f"{scratch}/parts/{low}")
        events = watch_crashes(spark, f"{scratch}/parts", f"{scratch}/many")
    assert alerts_of(warnings(events)) == want
    assert alerts_of(warnings(watch_crashes(spark, f"{scratch}/parts", f"{scratch}/many"))) == want


def test_alerts_follow_the_landing_table(spark, scratch):
    table = f"{scratch}/coin_snapshots.parquet"
    for batch, price in ((1, 2.0), (2, 1.9), (3, 0.5)):
        landed_file(spark, table, f"part-{batch}", batch, price, coins=("a",))
    day = ("a", dt.date(2024, 1, 3))
    assert alerts_of(prices.stream_crash_alerts(spark, scratch)) == {day: (3, 0.75, "High Risk", False)}
    landed_file(spark, table, "part-1", 1, 0.6, coins=("a",))
    assert alerts_of(prices.stream_crash_alerts(spark, scratch)) == {}
