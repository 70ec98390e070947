"""Minutes in which traffic rises above or drops below what earlier days had at that hour.

Each direction has a sum that grows with every unusual minute and is set back
to zero by usual ones and by every change it reports. That is a sequential
test, yet its zeros cut time into stretches that do not depend on each other.
The cuts are found with running sums and minima per day, carried from day to
day; only stretches that can hold a change are then followed minute by minute.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conntrail.functions.time import epoch_seconds
from conntrail.storage import materialize

HOURS, MINUTES = 24, 60  # hours of a day, minutes of an hour


def minute_baseline(rows: DataFrame, time: str = "dt") -> DataFrame:
    """Every minute from the first to the last with rows: ``at`` (minutes since the epoch), ``n`` rows and ``expected``.

    ``expected`` is the mean of all minutes in the same UTC hour on earlier days, from the hour of the first row on.
    Minutes without such an hour are left out, as are rows without a time.
    """
    counts = materialize(
        rows.where(F.col(time).isNotNull()).groupBy(F.floor(epoch_seconds(F.col(time)) / 60).alias("at")).agg(F.count(F.lit(1)).alias("n")),
        "minute-counts")
    span = counts.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first IS NOT NULL")
    hour = lambda at: F.floor(F.col(at) / MINUTES)
    days = span.select("first", "last", F.explode(F.sequence(F.floor(hour("first") / HOURS), F.floor(hour("last") / HOURS))).alias("day")).repartition("day")
    hours = days.select("first", "last", F.explode(F.sequence(F.col("day") * HOURS, F.col("day") * HOURS + HOURS - 1)).alias("hour"))
    hours = hours.where(F.col("hour").between(hour("first"), hour("last")))
    totals = counts.groupBy(hour("at").alias("hour")).agg(F.sum("n").alias("total"))
    # One row an hour, so a century of the same hour is 36,500 rows.
    earlier = Window.partitionBy(F.pmod("hour", F.lit(HOURS))).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.join(totals, "hour", "left").select(
        "first", "last", "hour", F.sum(F.coalesce("total", F.lit(0))).over(earlier).alias("before"), F.count(F.lit(1)).over(earlier).alias("days"))
    minutes = known.where("days > 0").select(
        "first", "last", (F.col("before") / (F.col("days") * MINUTES)).alias("expected"),
        F.explode(F.sequence(F.col("hour") * MINUTES, F.col("hour") * MINUTES + MINUTES - 1)).alias("at"))
    minutes = minutes.where(F.col("at").between(F.col("first"), F.col("last")))
    return minutes.join(counts, "at", "left").select("at", F.coalesce("n", F.lit(0)).alias("n"), "expected")


def traffic_changes(rows: DataFrame, time: str = "dt", slack: float = 1.0, limit: float = 10.0) -> DataFrame:
    """One row per change: minute, direction ('rise' or 'drop'), connections and expected.

    A minute adds its distance from ``expected``, in units of sqrt(expected + 1)
    and less ``slack``, to the sum of its direction. Above ``limit`` the sum
    marks a change. No rows give no changes.
    """
    away = (F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    steps = F.explode(F.array(*(
        F.struct(F.lit(name).alias("direction"), (sign * away - slack).alias("step")) for name, sign in (("rise", 1), ("drop", -1)))))
    scored = minute_baseline(rows, time).select("at", "n", "expected", steps.alias("s")).select(
        "at", "n", "expected", "s.*", F.floor(F.col("at") / (HOURS * MINUTES)).alias("day"))
    so_far = Window.partitionBy("direction", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = scored.withColumn("sum", F.sum("step").over(so_far))
    scored = materialize(scored.withColumn("low", F.min("sum").over(so_far)), "minute-steps")

    past = Window.partitionBy("direction").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = scored.groupBy("direction", "day").agg(F.max_by("sum", "at").alias("sum"), F.min("low").alias("low"))
    days = days.select("direction", "day", "low", F.coalesce(F.sum("sum").over(past), F.lit(0.0)).alias("carried"))
    days = days.select("direction", "day", "carried", F.coalesce(F.min(F.col("carried") + F.col("low")).over(past), F.lit(0.0)).alias("lowest"))
    # The lowest running sum so far stays the same until the test is back at zero, so it names the stretch.
    stretches = scored.join(days, ["direction", "day"]).select(
        "direction", "at", "n", "expected", "step", (F.col("carried") + F.col("sum")).alias("sum"),
        F.least(F.lit(0.0), "lowest", F.col("carried") + F.col("low")).alias("stretch"))
    # Without its resets the test is never lower, so it passes the limit wherever the real one does.
    high = stretches.groupBy("direction", "stretch").agg(F.max("sum").alias("top")).where(F.col("top") - F.col("stretch") > limit * 0.999)
    followed = stretches.join(high.drop("top"), ["direction", "stretch"], "left_semi").drop("sum")

    def follow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Run the test over rows sorted by direction and time; a new stretch starts at zero."""
        stretch, total = None, 0.0
        for part in parts:
            marked = []
            for direction, name, step in zip(part["direction"], part["stretch"], part["step"]):
                if (direction, name) != stretch:
                    stretch, total = (direction, name), 0.0
                total = max(total + step, 0.0)
                marked.append(total > limit)
                if marked[-1]:
                    total = 0.0
            yield part.loc[marked, ["at", "direction", "n", "expected"]]

    in_order = followed.repartition("direction", "stretch").sortWithinPartitions("direction", "stretch", "at")
    found = in_order.mapInPandas(follow, "at long, direction string, n long, expected double")
    return found.select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "direction", F.col("n").alias("connections"), "expected")
