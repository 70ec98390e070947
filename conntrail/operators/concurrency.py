"""How many connections were open at once, by a sweep over their starts and ends.

A source with very many connections is reduced to one change per second first.
Running sums then cover a day each, on top of what the days before left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conntrail.functions.time import UNIT_SECONDS, epoch_seconds

_ENDLESS = 1e12  # seconds; longer than all times a timestamp can hold


def peak_concurrency(rows: DataFrame, key: str = "source_ip") -> DataFrame:
    """Per key: connections, the most that were open at one moment and the first such second.

    A connection is open from its start to its end, both included. A negative
    or missing duration counts as 0, an infinite one never ends. Rows with the
    same uid are one connection, from their earliest start to their latest
    end; rows without one are connections of their own. Rows without a key or
    a time are left out.
    """
    used = rows.where(F.col("dt").isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), "uid", epoch_seconds(F.col("dt")).alias("start"), "duration")
    # Starts are whole seconds, so a connection is gone from the second after its end's.
    length = F.when(F.col("duration") > 0, F.least("duration", F.lit(_ENDLESS))).otherwise(0.0)
    used = used.withColumn("gone", F.col("start") + F.floor(length) + 1)
    named = used.where("uid IS NOT NULL").groupBy("key", "uid").agg(F.min("start").alias("start"), F.max("gone").alias("gone"))
    spans = named.select("key", "start", "gone").union(used.where("uid IS NULL").select("key", "start", "gone"))

    changes = spans.select("key", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(1).alias("change")),
        F.struct(F.col("gone").alias("at"), F.lit(0).alias("opened"), F.lit(-1).alias("change")))).alias("c"))
    day = F.floor(F.col("at") / UNIT_SECONDS["day"])
    seconds = changes.groupBy("key", "c.at").agg(F.sum("c.opened").alias("opened"), F.sum("c.change").alias("change")).withColumn("day", day)
    so_far = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = seconds.withColumn("open", F.sum("change").over(so_far("key", "day").orderBy("at")))
    days = within.groupBy("key", "day").agg(
        F.sum("opened").alias("opened"), F.sum("change").alias("change"),
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    left_open = F.sum("change").over(so_far("key").orderBy("day")) - F.col("change")
    peaks = days.select("key", "opened", (F.col("peak.open") + left_open).alias("open"), "peak.before")
    best = peaks.groupBy("key").agg(F.sum("opened").alias("connections"), F.max(F.struct("open", "before")).alias("peak"))
    return best.select(
        F.col("key").alias(key), "connections", F.col("peak.open").alias("peak_connections"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"))
