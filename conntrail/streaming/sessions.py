"""Sessions of users while their events stream in.

A session closes once the stream has moved past it. Closed sessions are stored
and not read again while events arrive in time. Events too old for the open
sessions are kept in a side table. The report puts them where their time places
them, for which it reads the closed sessions of their users only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.operators import sessions
from conntrail.streaming import changelog
from conntrail.streaming.sources import landing_stream, run_until_caught_up

POINT = T.StructType().add("user_id", "long").add("event_id", "long").add("t", "long")
ASSIGNED = T.StructType([*POINT.fields]).add("start", "long").add("end", "long").add("open", "boolean")
SUMMARY = (
    T.StructType().add("user_id", "long").add("session_start", "timestamp").add("session_end", "timestamp").add("events", "long"))
NEWEST = T.StructType().add("newest", "long")
FIRST = -(2 ** 63)  # before every event


def session_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    pause: int = sessions.PAUSE_SECONDS, lateness: int = 3_600, files_per_trigger: int | None = None,
) -> DataFrame:
    """The sessions of all events landed so far.

    Events up to ``lateness`` seconds older than the newest one of earlier
    batches find their session open. A replayed batch reads what the batch
    before it left and replaces what its first attempt stored, so a restart
    neither loses nor repeats events.
    """
    base = output.rstrip("/")
    for name, stored, by in (("events", ASSIGNED, ["open"]), ("closed", SUMMARY, []), ("late", POINT, []), ("newest", NEWEST, [])):
        changelog.write_batch(spark.createDataFrame([], stored), f"{base}/{name}", -1, by)

    def newest(batch_id: int) -> int:
        seen = changelog.read_batches(spark, f"{base}/newest", NEWEST).where(F.col(changelog.BATCH) <= batch_id)
        found = seen.agg(F.max("newest")).first()[0]
        return FIRST if found is None else found - lateness * 1_000_000

    def assign(batch: DataFrame, batch_id: int) -> None:
        points = sessions.event_points(batch)
        changelog.write_batch(points.agg(F.max("t").alias("newest")), f"{base}/newest", batch_id)
        horizon, passed = newest(batch_id - 1), newest(batch_id)
        changelog.write_batch(points.where(F.col("t") < horizon), f"{base}/late", batch_id)
        before = _open_events(spark, base, batch_id - 1)
        assigned = sessions.add_session(points.where(F.col("t") >= horizon).unionByName(before), pause)
        still_open = F.col("end") >= F.lit(passed) - F.lit(0 if passed == FIRST else pause * 1_000_000)
        changelog.write_batch(assigned.withColumn("open", still_open), f"{base}/events", batch_id, by=["open"])
        done = changelog.read_batches(spark, f"{base}/events", ASSIGNED).where((F.col(changelog.BATCH) == batch_id) & ~F.col("open"))
        changelog.write_batch(sessions.summarise_sessions(done), f"{base}/closed", batch_id)

    run_until_caught_up(landing_stream(spark, landing, schema, files_per_trigger).writeStream.foreachBatch(assign), checkpoint)
    return current_sessions(spark, output, pause)


def _open_events(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """Events whose sessions were still open after a batch."""
    stored = changelog.read_batches(spark, f"{base}/events", ASSIGNED)
    return stored.where((F.col(changelog.BATCH) == batch_id) & F.col("open")).select(*POINT.names)


def current_sessions(spark: SparkSession, output: str, pause: int = sessions.PAUSE_SECONDS) -> DataFrame:
    """Closed and open sessions, with the events of the side table in their places."""
    base = output.rstrip("/")
    last = changelog.read_batches(spark, f"{base}/newest", NEWEST).agg(F.max(changelog.BATCH)).first()[0]
    waiting = _open_events(spark, base, -1 if last is None else last)
    late = changelog.read_batches(spark, f"{base}/late", POINT).select(*POINT.names)
    users = late.select("user_id").distinct()
    closed = changelog.read_batches(spark, f"{base}/closed", SUMMARY).select(*SUMMARY.names)
    closed_events = changelog.read_batches(spark, f"{base}/events", ASSIGNED).where(~F.col("open")).select(*POINT.names)
    again = waiting.unionByName(late).unionByName(closed_events.join(users, "user_id", "left_semi"))
    return closed.join(users, "user_id", "left_anti").unionByName(sessions.summarise_sessions(sessions.add_session(again, pause)))
