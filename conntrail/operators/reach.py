"""What an infection could have reached, following connections forward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.storage import keep_only_result, materialize


def _earliest(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """address and t, when each address was first infected.

    Each round passes on only what got earlier in the round before. Its result
    is stored, so that a lost executor repeats one round at most.
    """
    times = fresh = materialize(seeds, "infected")
    while not fresh.isEmpty():
        reached = (
            contacts.join(fresh.select(F.col("address").alias("source"), F.col("t").alias("since")), "source")
            .where("at > since").groupBy(F.col("target").alias("address")).agg(F.min("at").alias("t")))
        known = times.withColumnRenamed("t", "known")
        both = materialize(known.join(reached, "address", "full").select(
            "address", F.least("known", "t").alias("t"), (F.col("known").isNull() | (F.col("t") < F.col("known"))).alias("earlier")), "infected")
        times, fresh = both.select("address", "t"), both.where("earlier").select("address", "t")
    return times


@keep_only_result
def infection_reach(rows: DataFrame, kind: str = "CommandControl") -> DataFrame:
    """address, infected_at and hops of every address an infection could have reached.

    A source is infected by its first connection whose detailed label is
    ``kind``, a destination by any connection from a source infected strictly
    before it. The earliest time counts. hops is 0 for the former, else one
    more than the fewest hops of the infected sources that made contact at
    that time. Rows without a time or an endpoint are left out.
    """
    used = rows.where("dt IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL").select(
        F.col("source_ip").alias("source"), F.col("destination_ip").alias("target"), F.unix_seconds("dt").alias("at"),
        (F.col("detailed_label") == kind).alias("seed"))
    seeds = used.where("seed").groupBy(F.col("source").alias("address")).agg(F.min("at").alias("t"))
    seeds = materialize(seeds, "infection-seeds")
    first = seeds.agg(F.min("t")).first()[0]
    contacts = materialize(used.where(F.col("at") > F.lit(first)).select("source", "target", "at").distinct(), "contacts")
    times = materialize(_earliest(contacts, seeds), "infection-times")

    # Only contacts at the very moment of an infection can have caused it.
    own = seeds.select("address", F.col("t").alias("own"))
    starts = times.join(own, "address", "left").withColumn("seed", F.coalesce(F.col("own") == F.col("t"), F.lit(False)))
    target = starts.where("NOT seed").select(F.col("address").alias("target"), F.col("t").alias("at"))
    source = times.select(F.col("address").alias("source"), F.col("t").alias("since"))
    causes = materialize(contacts.join(target, ["target", "at"]).join(source, "source").where("since < at").select("source", "target"), "infection-causes")
    level = done = materialize(starts.where("seed").select("address", F.lit(0).alias("hops")), "infection-hops")
    while not level.isEmpty():
        following = causes.join(level.withColumnRenamed("address", "source"), "source").groupBy(F.col("target").alias("address")).agg((F.min("hops") + 1).alias("hops"))
        level = materialize(following.join(done, "address", "left_anti"), "infection-hops")
        done = done.union(level)
    return times.join(done, "address").select("address", F.timestamp_seconds("t").alias("infected_at"), "hops")
