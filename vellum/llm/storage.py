"""Intermediate results on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vellum.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the session's checkpoint folder, so no lost executor takes it along."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
