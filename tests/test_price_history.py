"""Prices over time on small series; all documents and prices are made up for the test."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.test_landing import landed_file
from tests.test_store import doc, landed
from vellum.operators.categorical import associations, chance_of
from vellum.plans import price_history as H


def store_prices(spark, folder, series):
    """Land one document for each price; None gives a document without one."""
    start = dt.date(2023, 1, 1)
    rows = []
    for coin, prices in series.items():
        for i, price in enumerate(prices):
            day = start + dt.timedelta(days=i)
            rows.append((f"l/{coin}_{day:%d-%m-%Y}.json", i, dt.datetime(2024, 1, 1), doc(coin, price)))
    landed(spark, rows).write.parquet(f"{folder}/coin_snapshots.parquet")
    return start


def test_drawdowns(spark, scratch):
    start = store_prices(spark, scratch, {"a": [10, 10, 7, 6, 10, 9], "b": [5, 4, 4, None, 4.5], "c": [0, 0, 1], "d": [1, 0.8, 2, 2.5, 0.1, 0.1, 1]})
    day = lambda i: None if i is None else start + dt.timedelta(days=i)
    rows = [(r.coin_id, r.peak_date, r.trough_date, r.recovery_date, round(r.depth, 9), r.days) for r in H.price_drawdowns(spark, scratch).collect()]
    want = [("a", 1, 3, 4, 0.4, 3), ("b", 0, 1, None, 0.2, 4), ("d", 0, 1, 2, 0.2, 2), ("d", 3, 4, None, 0.96, 3)]
    assert sorted(rows) == [(coin, day(a), day(b), day(c), depth, days) for coin, a, b, c, depth, days in want]


def test_store_as_of_any_moment(spark, scratch):
    for batch, price in ((1, 1.5), (2, 2.5)):
        landed_file(spark, f"{scratch}/coin_snapshots.parquet", f"part-{batch}", batch, price, coins=("a",))
    known = lambda day, hour=0: [float(r.price_usd) for r in H.prices_as_of(spark, scratch, dt.datetime(2024, 2, day, hour)).orderBy("price_date").collect()]
    assert known(1) == [1.5] and known(2) == known(20) == [1.5, 2.5]
    assert H.prices_as_of(spark, scratch, dt.datetime(2024, 1, 31)).count() == 0


def plain_forecast(changes):
    """Every order on its own, by normal equations; errors are followed step by step through simulated shocks."""
    count, best = len(changes) - 7, None
    for p in range(8):
        x = np.array([[1.0, *(changes[t - k] for k in range(1, p + 1))] for t in range(7, len(changes))])
        y = changes[7:]
        b = np.linalg.solve(x.T @ x, x.T @ y)
        squares = ((y - x @ b) ** 2).sum()
        score = count * math.log(squares / count) + 2 * p
        if best is None or score < best[0]:
            best = (score, p, b, squares / (count - p - 1))
    _, p, b, variance = best

    def path(shock=None):
        past, sums = list(changes), [0.0]
        for step in range(7):
            past.append(b[0] + sum(b[k] * past[-k] for k in range(1, p + 1)) + (step == shock))
            sums.append(sums[-1] + past[-1])
        return np.array(sums[1:])

    spread = sum((path(shock) - path()) ** 2 for shock in range(7)) * variance
    return p, path(), np.sqrt(spread)


def test_week_ahead(spark, scratch):
    rng = np.random.default_rng(3)
    changes = [0.0, 0.0]
    for _ in range(220):
        changes.append(0.5 * changes[-1] - 0.3 * changes[-2] + rng.normal(scale=0.02))
    prices = [round(float(v), 8) for v in 100 * np.exp(np.cumsum(changes))]
    start = store_prices(spark, scratch, {"wave": prices, "short": prices[:179], "flat": [3.0] * 180})
    rows = {(r.coin_id, r.step): r for r in H.week_ahead_forecast(spark, scratch).collect()}
    assert sorted(rows) == [(coin, step) for coin in ("flat", "wave") for step in range(1, 8)]
    assert all(rows["flat", step][3:] == (0, 3.0, 3.0, 3.0) for step in range(1, 8))
    order, sums, spread = plain_forecast(np.diff(np.log(prices)))
    for step in range(1, 8):
        r = rows["wave", step]
        assert r.model_order == order >= 2 and r.forecast_date == start + dt.timedelta(days=len(prices) - 1 + step)
        middle, width = prices[-1] * math.exp(sums[step - 1]), 1.959963984540054 * spread[step - 1]
        assert (r.predicted, r.lower, r.upper) == pytest.approx((middle, middle * math.exp(-width), middle * math.exp(width)), rel=1e-9)


def test_upper_tail_of_chi_square():
    table = {1: 3.841, 2: 5.991, 3: 7.815, 4: 9.488, 7: 14.067, 30: 43.773}
    assert all(chance_of(value, df) == pytest.approx(0.05, abs=2e-5) for df, value in table.items())
    assert chance_of(0.0, 3) == 1.0 and chance_of(1e6, 9) == 0.0


def test_associations(spark):
    rows = [("x", "p", "k", "u")] * 30 + [("y", "q", "k", "v")] * 20 + [("x", "p", "k", None)] * 5 + [(None, "q", "k", "v")] * 9 + [("y", "q", "k", "u")] * 4
    found = {(r.question_a, r.question_b): r for r in associations(spark.createDataFrame(rows, "a string, b string, c string, d string"), ["d", "c", "b", "a"]).collect()}
    assert len(found) == 6 and found["a", "b"].cramers_v == pytest.approx(1.0) and found["a", "b"].chi_square == pytest.approx(59.0)
    assert tuple(found["a", "c"])[2:] == (59, 0, None, None, False)
    counts = np.array([[30, 0], [4, 20]])
    expected = counts.sum(1, keepdims=True) * counts.sum(0) / 54
    assert found["a", "d"].chi_square == pytest.approx(((counts - expected) ** 2 / expected).sum()) and found["a", "d"].significant
