"""Cleaning of numbers and instants that arrive as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_numeric(col: Column, chars: str = "+,$") -> Column:
    """Remove every character of ``chars`` from ``col`` and read the rest as a double.

    ``'10,000+'`` gives 10000.0 and ``'$2.99'`` 2.99; text that is still not a
    number gives NULL rather than failing the job.
    """
    text = F.translate(col.cast("string"), chars, "")
    # The cast alone would also read "10d" and "1f", which end in a type letter.
    return F.when(~text.rlike(r"[dDfF]\s*$"), text.try_cast("double"))


def strip_sentinel(col: Column, tokens: Iterable[str] = ("?",)) -> Column:
    """NULL where ``col`` equals one of the placeholder ``tokens`` exactly."""
    return F.when(~col.isin(*list(tokens)) | col.isNull(), col)


# ISO 8601 forms seen in exports: 2013-06-25T09:41:32Z and 2013-06-25 09:41:32+00:00.
_UTC_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def parse_utc_timestamp(col: Column) -> Column:
    """Parse ISO 8601 text carrying a UTC offset into a timestamp (an instant).

    Each known form is tried in turn; unparseable text gives NULL.
    """
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(p)) for p in _UTC_PATTERNS])
