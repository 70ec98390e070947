"""Events of a user grouped into sessions that end with a pause.

Events in the same stretch of time as long as the pause always share a session,
so only the stretches of a user are ordered, never all events of a busy one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAUSE_SECONDS = 1_800


def event_points(events: DataFrame) -> DataFrame:
    """user_id, event_id and ``t``, the event's time in microseconds. Events without a user or a time are left out.

    Times stored without a time zone are read as UTC.
    """
    zoneless = isinstance(events.schema["ts"].dataType, T.TimestampNTZType)
    ts = F.concat(F.col("ts").cast("string"), F.lit("+00:00")).cast("timestamp") if zoneless else F.col("ts")
    points = events.select(F.col("user_id").cast("long").alias("user_id"), "event_id", F.unix_micros(ts).alias("t"))
    return points.where(F.col("user_id").isNotNull() & F.col("t").isNotNull())


def add_session(points: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Add ``start`` and ``end`` of each event's session. A pause of exactly ``pause`` seconds does not end one."""
    micros = pause * 1_000_000
    points = points.select("user_id", "event_id", "t", F.floor(F.col("t") / micros).alias("stretch"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    stretches = points.groupBy("user_id", "stretch").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    before = F.col("first") - F.lag("last").over(order)
    starts = stretches.withColumn("begins", F.when(before.isNull() | (before > micros), F.col("first")))
    sessions = starts.withColumn("start", F.max("begins").over(order))
    ends = sessions.withColumn("end", F.max("last").over(Window.partitionBy("user_id", "start")))
    return points.join(ends.select("user_id", "stretch", "start", "end"), ["user_id", "stretch"]).drop("stretch")


def summarise_sessions(assigned: DataFrame) -> DataFrame:
    """user_id, session_start, session_end and events, the number of distinct event ids."""
    time = lambda c: F.timestamp_micros(F.col(c))
    return assigned.groupBy("user_id", "start", "end").agg(F.count_distinct("event_id").alias("events")).select(
        "user_id", time("start").alias("session_start"), time("end").alias("session_end"), "events")


def user_sessions(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """All sessions of a table of events."""
    return summarise_sessions(add_session(event_points(events), pause))
