"""The latest event before each row, for keys with any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STRETCH = 3600  # seconds ordered in one task


def add_latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """Add ``values`` of the latest of ``events`` with the row's key strictly before its time.

    ``time`` is in whole seconds in both tables, and events have at most one
    row per key and second. Every row stays; without a key, a time or such an
    event its values are NULL. Names in ``values`` must be new to ``rows``.

    Only seconds are ordered, an hour of a key at a time. The last event of
    each hour is handed on to the hours after it.
    """
    stretch = F.floor(F.col("t") / _STRETCH).alias("part")
    event = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("k"), F.col(time).alias("t"), F.struct(F.col(time).alias("t"), *values).alias("event"))
    asked = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(F.col(key).alias("k"), F.col(time).alias("t")).distinct()
    both = event.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).select("*", stretch)

    earlier = Window.partitionBy("k", "part").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("near", F.last("event", ignorenulls=True).over(earlier)).where("asked")
    before = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = both.groupBy("k", "part").agg(F.max_by("event", F.when(F.col("event").isNotNull(), F.col("t"))).alias("last"))
    handed = parts.select("k", "part", F.last("last", ignorenulls=True).over(before).alias("far"))
    latest = found.join(handed, ["k", "part"]).select("k", F.col("t").alias("__at"), F.coalesce("near", "far").alias("__event"))
    joined = rows.join(latest, (F.col(key) == F.col("k")) & (F.col(time) == F.col("__at")), "left")
    return joined.select(*(rows[c] for c in rows.columns), *(F.col(f"__event.{v}").alias(v) for v in values))
