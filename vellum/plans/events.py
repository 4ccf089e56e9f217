"""An application event log: per-user balances that never go below zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import series
from vellum.sources.tables import read_table

CREDIT_TYPES = ("purchase",)
DEBIT_TYPES = ("error",)
RESET_TYPES = ("signup",)


def floored_event_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per user: purchases add their value, errors subtract it,
    the balance is floored at zero after every event and restarts at 0 on signup.

    Events are ordered by time, then event id; an event delivered twice counts once. Computed with running window sums
    per user (no per-row Python).
    """
    ev = read_table(spark, data_dir, "events").filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    delta = (
        F.when(F.col("event_type").isin(*CREDIT_TYPES), F.col("value"))
        .when(F.col("event_type").isin(*DEBIT_TYPES), -F.col("value"))
        .otherwise(F.lit(0.0))
    )
    ev = ev.withColumn("delta", F.coalesce(delta, F.lit(0.0))).withColumn("_t", F.struct("ts", "event_id"))
    # Days are scanned independently and stitched together, so a user with a large
    # share of all events is not one window partition.
    out = series.floored_running_total(
        ev, "user_id", "_t", "delta", F.col("event_type").isin(*RESET_TYPES), chunk=F.to_date("ts")
    )
    return out.select("user_id", "event_id", "ts", "event_type", "delta", "balance")


def balance_target_share(spark: SparkSession, data_dir: str, target: float = 100.0) -> DataFrame:
    """Share of users whose final balance is at or above ``target``."""
    b = floored_event_balance(spark, data_dir)
    final = b.groupBy("user_id").agg(F.max_by("balance", F.struct("ts", "event_id")).alias("balance"))
    return final.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg((F.col("balance") >= target).cast("double")).alias("share_at_or_above"),
    )
