"""Numbers inside JSON documents.

Documents are parsed once into Spark's binary VARIANT form; paths are then read
without re-parsing the text. A value counts as a number only when the JSON holds
a number: strings such as ``"n/a"`` or ``"12.5"`` and JSON ``null`` give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "~end~"
# Variant type names that stand for JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_json_or_null(text: Column) -> Column:
    """VARIANT of ``text``, or NULL when ``text`` is not exactly one valid JSON value.

    Spark's parser stops after the first complete value. Parsed as the first element of
    a list with a known second one, text that goes on after its value is found out.
    Keys may repeat if the session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    second, third = F.try_variant_get(listed, "$[1]", "string"), F.try_variant_get(listed, "$[2]", "variant")
    return F.when((second == _END) & third.isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def is_json_number(variant: Column, path: str) -> Column:
    """True when ``path`` inside ``variant`` holds a JSON number."""
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.coalesce(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.lit(False))


def json_double(variant: Column, path: str) -> Column:
    """The number at ``path`` as a double; NULL when absent or not a number."""
    return F.when(is_json_number(variant, path), F.try_variant_get(variant, path, "double"))


def json_decimal(variant: Column, path: str, precision: int = 20, scale: int = 8) -> Column:
    """The number at ``path`` as ``decimal(precision, scale)``, rounded half-up.

    NULL when absent, not a number, or too large for the type.
    """
    return F.when(
        is_json_number(variant, path),
        F.try_variant_get(variant, path, f"decimal({precision},{scale})"),
    )
