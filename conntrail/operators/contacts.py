"""Who contacts whom, how regularly and how widely: episodes, channels and fan-out.

A busy source may hold a large part of all rows. Its rows are therefore reduced
to seconds or half hours first and ordered only within stretches of time, so no
task orders a source's whole history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.functions.time import epoch_seconds

CHANNEL = ("source_ip", "destination_ip", "destination_port")
_DAY = 86_400


def attack_episodes(rows: DataFrame, pause: int = 1800) -> DataFrame:
    """Connections of one source and detailed label, merged until a pause of more than ``pause`` seconds.

    Rows without a time or a detailed label are left out; a NULL source is one
    source. Rows in the same stretch of ``pause`` seconds always share an
    episode, so only the stretches are ordered.
    """
    key = ["source_ip", "detailed_label"]
    used = rows.where(F.col("dt").isNotNull() & F.col("detailed_label").isNotNull()).select(
        *key, "destination_ip", "destination_port", epoch_seconds(F.col("dt")).alias("t"))
    used = used.withColumn("stretch", F.floor(F.col("t") / pause))
    order = Window.partitionBy(*key).orderBy("stretch")
    stretches = used.groupBy(*key, "stretch").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    pause_before = F.col("first") - F.lag("last").over(order)
    starts = stretches.withColumn("start", F.when(pause_before.isNull() | (pause_before > pause), F.col("first")))
    episodes = starts.select(
        F.col("source_ip").alias("source"), F.col("detailed_label").alias("kind"), F.col("stretch").alias("within"),
        F.max("start").over(order).alias("episode"))
    same = F.col("source_ip").eqNullSafe(F.col("source")) & (F.col("detailed_label") == F.col("kind")) & (F.col("stretch") == F.col("within"))
    return used.join(episodes, same).groupBy(*key, "episode").agg(
        F.timestamp_seconds(F.max("t")).alias("last_seen"), F.count(F.lit(1)).alias("connections"),
        F.count_distinct("destination_ip").alias("destinations"), F.count_distinct("destination_port").alias("ports"),
    ).select(*key, F.timestamp_seconds("episode").alias("first_seen"), "last_seen", "connections", "destinations", "ports")


def beaconing_channels(rows: DataFrame, least: int = 3) -> DataFrame:
    """How evenly each source contacts each destination and port: mean gap, its deviation and their ratio.

    Contacts are distinct seconds. Channels with fewer than ``least`` contacts
    show no rhythm and are left out, as are rows without a time or an endpoint.
    """
    used = rows.where(F.col("dt").isNotNull()).dropna(subset=list(CHANNEL))
    seconds = used.groupBy(*CHANNEL, epoch_seconds(F.col("dt")).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    # Gaps within a day, then those between the days of a channel.
    square = lambda gap: gap.cast("decimal(13,0)") * gap.cast("decimal(13,0)")
    seconds = seconds.withColumn("day", F.floor(F.col("t") / _DAY))
    gap = F.col("t") - F.lag("t").over(Window.partitionBy(*CHANNEL, "day").orderBy("t"))
    days = seconds.withColumn("square", square(gap)).groupBy(*CHANNEL, "day").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("contacts"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.coalesce(F.sum("square"), F.lit(0)).alias("squares"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy(*CHANNEL).orderBy("day"))
    channels = days.withColumn("night", F.coalesce(square(night), F.lit(0))).groupBy(*CHANNEL).agg(
        F.sum("n").alias("connections"), F.sum("contacts").alias("contacts"), F.min("first").alias("first"), F.max("last").alias("last"),
        (F.sum("squares") + F.sum("night")).cast("decimal(28,0)").alias("squares"))
    gaps, whole = F.col("contacts") - 1, F.col("last") - F.col("first")
    # Whole numbers up to the root, so that even contact gives exactly 0.
    spread = F.sqrt((gaps.cast("decimal(10,0)") * F.col("squares") - square(whole)).cast("double")) / gaps
    return channels.where(F.col("contacts") >= least).select(
        *CHANNEL, "connections", "contacts", F.timestamp_seconds("first").alias("first_seen"), F.timestamp_seconds("last").alias("last_seen"),
        (whole / gaps).alias("mean_gap"), spread.alias("gap_deviation"), (spread / (whole / gaps)).alias("irregularity"))


def add_fan_out(rows: DataFrame, values: Mapping[str, str], minutes: Mapping[str, int], key: str = "source_ip") -> DataFrame:
    """Add how many distinct values each row's key had in the minutes before the row's second.

    ``values`` maps the start of a new column's name to the column it counts,
    ``minutes`` the end of the name to the length of the frame. Frames are those
    of the trailing features: rows of the same second are out, and rows without
    a time share one frame per key that holds them all.

    A value counts from the second after a contact until the frame has passed
    or the next contact takes over. A running sum of these starts and ends
    gives the distinct count, within stretches of time that also receive the
    last contacts of the stretch before.
    """
    timed = rows.withColumn("__t", epoch_seconds(F.col("dt")))
    names = [(v, m, f"{v}_{m}") for v in values for m in minutes]
    longest = 60 * max(minutes.values())
    length = 4 * longest
    part = F.floor(F.col("t") / length)
    seen = timed.select(F.col(key).alias("k"), F.col("__t").alias("t"), F.explode(F.array(*(
        F.struct(F.lit(v).alias("kind"), F.col(c).alias("value")) for v, c in values.items()))).alias("e")).select("k", "t", "e.*")
    contacts = seen.where("t IS NOT NULL AND value IS NOT NULL").distinct().withColumn("part", F.explode(
        F.when(F.pmod("t", F.lit(length)) >= length - longest, F.array(part, part + 1)).otherwise(F.array(part))))
    following = F.lead("t").over(Window.partitionBy("k", "kind", "value", "part").orderBy("t"))
    begin = F.greatest(F.col("t") + 1, F.col("part") * length)
    contacts = contacts.withColumn("begin", begin).withColumn("next", following)

    def changes(at: str, counted: Sequence[tuple[str, str, Column]]) -> list[Column]:
        return [F.col(at).alias("at"), *(F.when(F.col("kind") == v, change).otherwise(0).alias(name) for v, name, change in counted)]

    ends = {m: F.least(F.col("t") + 60 * n, F.col("next")) for m, n in minutes.items()}
    open_ = {m: (ends[m] >= F.col("begin")).cast("int") for m in minutes}
    deltas = contacts.select("k", "part", *changes("begin", [(v, name, open_[m]) for v, m, name in names]))
    for m in minutes:
        closed = contacts.withColumn("end", ends[m] + 1)
        deltas = deltas.unionByName(closed.select("k", "part", *changes(
            "end", [(v, name, -open_[m] if n == m else F.lit(0)) for v, n, name in names])))
    asked = timed.where("__t IS NOT NULL").select(F.col(key).alias("k"), F.col("__t").alias("t")).distinct().select(
        "k", part.alias("part"), F.col("t").alias("at"), *(F.lit(0).alias(name) for *_, name in names), F.lit(True).alias("asked"))
    steps = deltas.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("k", "part", "at").agg(
        *(F.sum(name).alias(name) for *_, name in names), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("k", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.select("k", "at", "asked", *(F.sum(name).over(so_far).alias(name) for *_, name in names)).where("asked").drop("asked")
    untimed = timed.where("__t IS NULL").groupBy(F.col(key).alias("k")).agg(
        *(F.count_distinct(values[v]).alias(name) for v, _, name in names)).withColumn("at", F.lit(None).cast("long"))
    every = counts.unionByName(untimed)
    joined = timed.join(every, F.col(key).eqNullSafe(F.col("k")) & F.col("__t").eqNullSafe(F.col("at")), "left")
    return joined.select(*rows.columns, *(name for *_, name in names))
