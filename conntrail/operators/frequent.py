"""Most frequent values per group, from small summaries that can be stored and combined.

A summary keeps its size however many rows it has seen, so a hot group costs
no more than a quiet one, and a day is combined from its hours without
reading rows again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACKED = 4_000  # values a summary follows; counts are then off by less than a thousandth of all rows


def summarise(rows: DataFrame, value: str, *groups: Column, tracked: int = TRACKED) -> DataFrame:
    """Per group: ``summary`` of the values and the exact ``total`` of rows. Rows without a value are left out.

    Groups of up to ``tracked`` different values are summarised without loss.
    """
    known = rows.where(F.col(value).isNotNull())
    return known.groupBy(*groups).agg(
        F.call_function("approx_top_k_accumulate", F.col(value), F.lit(tracked)).alias("summary"), F.count(F.lit(1)).alias("total"))


def combine(summaries: DataFrame, *groups: Column) -> DataFrame:
    """Summaries of larger groups, made from those of their parts."""
    return summaries.groupBy(*groups).agg(
        F.call_function("approx_top_k_combine", F.col("summary")).alias("summary"), F.sum("total").alias("total"))


def heavy_values(summaries: DataFrame, share: float = 0.01) -> DataFrame:
    """One row per group and value that makes up at least ``share`` of the group's rows.

    Adds ``value`` and ``rows``, its estimated number, which is never below the
    true one. A value just short of the share may therefore be listed, too.
    """
    # Twice as many as can reach the share, so that overestimated ones push none out.
    most = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(math.ceil(2 / share)))
    listed = summaries.withColumn("__found", F.explode(most)).drop("summary")
    found = listed.withColumns({"value": F.col("__found.item"), "rows": F.col("__found.count")}).drop("__found")
    return found.where(F.col("rows") >= F.col("total") * share)
