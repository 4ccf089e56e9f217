"""Column expressions used across the jobs. All run inside Spark's code generation."""

from vellum.functions.calendar import calendar_fields, iso_timestamp, snapshot_file_name, utc_wall_clock
from vellum.functions.json_fields import is_json_number, json_decimal, json_double, parse_json_or_null
from vellum.functions.text import clean_numeric, parse_utc_timestamp, strip_sentinel

__all__ = [
    "calendar_fields",
    "clean_numeric",
    "is_json_number",
    "iso_timestamp",
    "json_decimal",
    "json_double",
    "parse_json_or_null",
    "parse_utc_timestamp",
    "snapshot_file_name",
    "strip_sentinel",
    "utc_wall_clock",
]
