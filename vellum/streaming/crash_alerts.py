"""Warnings of sharp price falls while documents still arrive.

Every coin's newest prices are kept as the state of a stream. Batches are applied one after the other in
the order of their ids, and after each one the days around a changed price are judged again. What changes
goes to an event log: a warning, another size of the fall, or a withdrawal when a late file or a
correction undoes it. Batches have to land in the order of their ids.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vellum.session import hadoop_fs
from vellum.sources.landed_files import LandedFiles
from vellum.sources.snapshots import parse_landed
from vellum.streaming.ingest import landed_stream

#: Rows between the compared prices, and the least fall that is warned of.
SPAN, LEAST_FALL = 2, Decimal("0.2")
EVENTS = "coin_id string, price_date date, batch_id long, step long, fall double"


class Series:
    """A coin's current prices by day, and the falls that are warned of."""

    def __init__(self, held: str | None):
        self.landed, self.prices, self.falls, self.step = json.loads(held) if held else ({}, {}, {}, 0)
        self.days = sorted(self.prices)

    def dump(self) -> str:
        return json.dumps([self.landed, self.prices, self.falls, self.step])

    def deliver(self, day: str, price: str | None, order: list) -> bool:
        """Take a delivery unless a later landing is known, and tell whether the day's price changed."""
        if day in self.landed and self.landed[day] >= order:
            return False
        self.landed[day] = order
        before = self.prices.pop(day, None)
        if price is not None:
            self.prices[day] = price
        if (before is None) != (price is None):
            if price is None:
                del self.days[bisect_left(self.days, day)]
            else:
                insort(self.days, day)
        return before != price

    def fall(self, day: str) -> float | None:
        """The fall of a day that deserves a warning."""
        at = bisect_left(self.days, day)
        if day not in self.prices or at < SPAN:
            return None
        price, earlier = Decimal(self.prices[day]), Decimal(self.prices[self.days[at - SPAN]])
        # Compared without dividing, so that a fall of exactly a fifth counts.
        deep = earlier and (earlier - price) * (1 if earlier > 0 else -1) >= LEAST_FALL * abs(earlier)
        return float(1 - price / earlier) if deep else None

    def judge(self, changed: set[str]) -> Iterator[tuple[str, float | None]]:
        """Days whose warning is new, different or withdrawn after the prices of ``changed`` days have changed."""
        near = set(changed)
        for day in changed:
            at = bisect_right(self.days, day)
            near.update(self.days[at : at + SPAN])
        for day in sorted(near):
            fall = self.fall(day)
            if fall != self.falls.pop(day, None):
                yield day, fall
            if fall is not None:
                self.falls[day] = fall


def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The events of one coin."""
    series, events = Series(state.get[0] if state.exists else None), []
    for batch, rows in pd.concat(parts).groupby("batch_id", sort=True):
        series.step += 1
        deliveries = zip(rows["day"], rows["price"], rows["landed"], rows["checksum"])
        changed = {day for day, price, landed, checksum in deliveries if series.deliver(day, price, [int(landed), int(batch), int(checksum)])}
        events += [(*key, pd.Timestamp(day).date(), batch, series.step, fall) for day, fall in series.judge(changed)]
    state.update((series.dump(),))
    if events:
        yield pd.DataFrame(events, columns=["coin_id", "price_date", "batch_id", "step", "fall"]).astype({"fall": "float64"})


def watch_crashes(spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every file landed so far, then stop; return all events.

    Progress, the coins' state and the events lie below ``root``, so another call takes only new files. A file
    that was changed or removed since is an error: begin with another ``root`` then.
    """
    files = LandedFiles(spark, f"{root}/files")
    new = files.new(landing).checkpoint()
    if not new.isEmpty():
        landed = parse_landed(landed_stream(spark, landing, files_per_trigger)).filter("valid")
        price = F.col("price_usd").cast("string").alias("price")
        rows = landed.select(
            "coin_id", "batch_id", F.col("price_date").cast("string").alias("day"), price, F.unix_micros("landed_at").alias("landed"), F.xxhash64("raw_json").alias("checksum")
        )
        events = rows.groupBy("coin_id").applyInPandasWithState(follow, EVENTS, "held string", "append", GroupStateTimeout.NoTimeout)
        writer = events.writeStream.format("parquet").option("path", f"{root}/events").option("checkpointLocation", f"{root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        files.enter(new)
    fs, folder = hadoop_fs(spark, f"{root}/events")
    return spark.read.schema(EVENTS).parquet(f"{root}/events") if fs.exists(folder) else spark.createDataFrame([], EVENTS)


def warnings(events: DataFrame) -> DataFrame:
    """One row for each coin and day that was ever warned of: when first, how deep the fall was then, and whether it was withdrawn."""
    key = ["coin_id", "price_date"]
    # A batch that was taken in several steps counts as it was after the last.
    settled = events.groupBy(*key, "batch_id").agg(F.max_by("fall", "step").alias("fall"))
    first = F.min(F.when(F.col("fall").isNotNull(), F.struct("batch_id", "fall"))).alias("first")
    found = settled.groupBy(*key).agg(first, F.max_by(F.col("fall").isNull(), "batch_id").alias("withdrawn")).filter("first is not null")
    level = F.when(F.col("first.fall") >= 0.5, "High Risk").otherwise("Medium Risk").alias("level")
    return found.select(*key, F.col("first.batch_id").alias("first_batch"), F.col("first.fall").alias("first_fall"), level, "withdrawn")
