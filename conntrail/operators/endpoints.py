"""Addresses seen as both source and destination.

Both roles are unpivoted into one (address, role) stream and grouped once, so
the two address sets are never shuffled and joined separately, and no side of
unbounded size is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _roles(df: DataFrame, left: str, right: str) -> DataFrame:
    pairs = F.array(
        F.struct(F.col(left).alias("address"), F.lit(True).alias("src"), F.lit(False).alias("dst")),
        F.struct(F.col(right).alias("address"), F.lit(False).alias("src"), F.lit(True).alias("dst")),
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("address")
        .agg(F.max("src").alias("is_src"), F.max("dst").alias("is_dst"))
    )


def common_endpoints(df: DataFrame, left: str = "source_ip", right: str = "destination_ip") -> DataFrame:
    """One row per non-NULL address found in both columns."""
    roles = _roles(df, left, right)
    return roles.where(F.col("address").isNotNull() & F.col("is_src") & F.col("is_dst")).select(
        F.col("address").alias(left), F.col("address").alias(right)
    )


def endpoint_overlap(df: DataFrame, left: str = "source_ip", right: str = "destination_ip") -> DataFrame:
    """Sizes of the source set and destination set (NULL counted as one value
    when present) and of their non-NULL intersection."""
    roles = _roles(df, left, right)
    return roles.agg(
        F.count_if("is_src").cast("long").alias("source_addresses"),
        F.count_if("is_dst").cast("long").alias("destination_addresses"),
        F.count_if(F.col("address").isNotNull() & F.col("is_src") & F.col("is_dst"))
        .cast("long").alias("common_addresses"),
    )
