"""Text expressions for raw delimited log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "|"


def strip_carriage_return(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, "\r\\z", "")


def split_fields(col: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split on every separator; n separators give n + 1 fields, empty ones kept."""
    return F.split(col, "[" + separator + "]", -1)


def header_name(col: Column) -> Column:
    """A header field as a column name: '.' and '-' become '_'."""
    return F.translate(col, ".-", "__")
