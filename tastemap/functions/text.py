"""Column expressions for delivered comma-separated rating lines.

Lines are unquoted and read by position.  A field list is the line split on commas with
trailing empty fields removed (so ``1,2,4.0,`` has four fields), the way the legacy
reader's ``split(",")`` behaved.  Validation is strict: ids are an optional sign and
ASCII digits within signed 64-bit range, ratings an optional sign and ASCII digits with
at most one decimal point.  Spaces, quotes, full-width digits or words make a field
unusable rather than silently trimmed or coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^[+-]?[0-9]+\z"
RATING_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

FILE_KINDS = ("train", "test", "truth")


def strip_carriage_return(value: Column) -> Column:
    """Remove one trailing carriage return; nothing else is trimmed."""
    return F.regexp_replace(value, r"\r\z", "")


def file_kind(file_name: Column) -> Column:
    """'train', 'test' or 'truth' from the start of the last path part, else null."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    expr = F.lit(None).cast("string")
    for kind in reversed(FILE_KINDS):
        expr = F.when(base.startswith(f"{kind}_"), F.lit(kind)).otherwise(expr)
    return expr


def fields(value: Column) -> Column:
    """Array of fields with trailing empty fields removed (an all-comma line has none)."""
    trimmed = F.regexp_replace(value, r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def field(arr: Column, i: int) -> Column:
    """0-based field, null when absent."""
    return F.get(arr, i)


def parse_id(text: Column) -> Column:
    """64-bit id, or null when the text is not an id or overflows."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """Rating as double, or null when the text is not a plain decimal number."""
    return F.when(text.rlike(RATING_PATTERN), text.try_cast("double"))
