"""Quantiles of measures over any span of days, from one small sketch per day.

Days are sketched once. Longer spans merge the sketches of their days and
never read the rows again, and a day delivered anew replaces its own sketches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conntrail.functions.time import UNIT_SECONDS, time_bucket
from conntrail.schema import MEASURE_COLUMNS, NUMERIC_SENTINEL

SIZE = 800  # values a sketch keeps at its widest; ranks are then off by less than one in a hundred
FINE_SIZE = 3_200  # ranks off by less than one in two hundred, also after merging
WEEK_START = 3  # days from a Monday to the epoch's first day, a Thursday


def sketch_days(
    rows: DataFrame, time: str = "dt", measures: Sequence[str] = MEASURE_COLUMNS, missing: float = NUMERIC_SENTINEL,
    size: int = SIZE, untimed: bool = False,
) -> DataFrame:
    """day, measure, n and sketch for every day and measure that has values.

    NULL, NaN and ``missing`` are no values. Rows without a time are left out,
    or with ``untimed`` sketched under a NULL day.
    """
    known = [F.when(~F.isnan(m) & (F.col(m) != missing), F.col(m).cast("double")).alias(f"m{i}") for i, m in enumerate(measures)]
    values = (rows if untimed else rows.where(F.col(time).isNotNull())).select(time_bucket("day", F.col(time)).alias("day"), *known)
    days = values.groupBy("day").agg(*(
        F.struct(F.lit(m).alias("measure"), F.count(f"m{i}").alias("n"), F.kll_sketch_agg_double(f"m{i}", size).alias("sketch")).alias(f"s{i}")
        for i, m in enumerate(measures)))
    return days.select("day", F.inline(F.array(*(f"s{i}" for i in range(len(measures)))))).where("n > 0")


def trailing_quantiles(sketches: DataFrame, days: int = 7, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """For every sketched day and measure: days and values in the ``days`` days up to it, and their quantiles.

    Days without values add nothing and have no row of their own. The quantile
    of a share of 0.99 is named p99.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = sketches.select("day", "measure", "n", "sketch", ahead.alias("ahead"))
    spread = spread.withColumn("until", F.timestamp_seconds(F.unix_seconds("day") + F.col("ahead") * 86_400))
    merged = spread.groupBy("until", "measure").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"),
        F.bool_or(F.col("ahead") == 0).alias("sketched"))
    return merged.where("sketched").select(
        F.col("until").alias("day"), "measure", "days", "n",
        *_quantiles(shares))


def calendar_quantiles(sketches: DataFrame, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """period ('day' or 'week'), its start, measure, amount of values and their quantiles.

    Weeks start on Monday and merge the sketches of their days. Values without
    a day form a day and a week with a NULL start.
    """
    number = F.floor(F.unix_seconds("day") / UNIT_SECONDS["day"]) + WEEK_START
    monday = F.timestamp_seconds((number - F.pmod(number, F.lit(7)) - WEEK_START) * UNIT_SECONDS["day"])
    weeks = sketches.groupBy(monday.alias("start"), "measure").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    days = sketches.select(F.lit("day").alias("period"), F.col("day").alias("start"), "measure", "n", "sketch")
    both = days.unionByName(weeks.withColumn("period", F.lit("week")))
    return both.select("period", "start", "measure", F.col("n").alias("amount"), *_quantiles(shares))


def _quantiles(shares: Sequence[float]) -> list[Column]:
    return [F.kll_sketch_get_quantile_double("sketch", F.lit(float(s))).alias(f"p{s * 100:g}") for s in shares]
