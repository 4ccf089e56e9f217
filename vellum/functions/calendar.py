"""Calendar fields and date renderings that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that field functions (``year``, ``month`` ...) read UTC.

    ``year(ts)`` follows the session time zone; applied to this column it gives the
    UTC year whatever the session's zone is.
    """
    return F.to_utc_timestamp(ts, F.current_timezone())


def iso_timestamp(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC without offset, as Python's ``isoformat``.

    Seconds always appear; microseconds only when they are not zero.
    """
    wall = utc_wall_clock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(wall, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def calendar_fields(date: Column) -> dict[str, Column]:
    """Weekday (Monday 0), weekend flag, ISO week, month and quarter of a date."""
    dow = F.weekday(date)
    return {
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "iso_week": F.weekofyear(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
    }


def snapshot_file_name(key: Column, date: Column) -> Column:
    """``{key}_{dd-MM-yyyy}.json``, the landing name of one key's document for a day."""
    return F.concat(key, F.lit("_"), F.date_format(date, "dd-MM-yyyy"), F.lit(".json"))
