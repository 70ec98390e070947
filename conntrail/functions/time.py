"""Event-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conntrail.functions.numbers import DECIMAL_PATTERN, trim_space


#: First second of the year 1 and last of the year 9999, UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
#: Epoch seconds as captures write them. So few digits always lie in that range
#: and need no exact decimal, which costs several times as much to read.
PLAIN_SECONDS = r"^[0-9]{1,11}([.][0-9]*)?$"


def epoch_to_timestamp(col: Column) -> Column:
    """Epoch-seconds text as a timestamp, the fraction cut off.

    The text is read as an exact decimal (fraction and exponent allowed), so no
    rounding through floating point or local-time text takes place; the result
    is the same in every session time zone. Unreadable text and times outside
    the years 1 to 9999, such as epochs in microseconds, give NULL.
    """
    text = trim_space(col)
    # Digits that the decimal cannot hold are cut, as the cast would round them.
    cut = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1")
    exact = F.when(text.rlike(DECIMAL_PATTERN), cut.try_cast("decimal(38,18)")).try_cast("long")
    in_range = F.when(exact.between(FIRST_SECOND, LAST_SECOND), exact)
    whole = F.substring_index(text, ".", 1).try_cast("long")
    return F.timestamp_seconds(F.when(text.rlike(PLAIN_SECONDS), whole).otherwise(in_range))


def epoch_seconds(col: Column) -> Column:
    """Whole seconds since the epoch of a timestamp column."""
    return F.unix_seconds(col.cast("timestamp"))


# Length of each bucket unit in seconds.
UNIT_SECONDS = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}


def time_bucket(unit: str, col: Column) -> Column:
    """The timestamp truncated down to the start of ``unit`` in UTC.

    Computed on epoch seconds, so the buckets do not move with the session
    time zone the way ``date_trunc`` does.
    """
    size = UNIT_SECONDS[unit]
    seconds = F.unix_seconds(col.cast("timestamp"))
    return F.timestamp_seconds(F.floor(seconds / size) * size)
