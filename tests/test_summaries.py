"""Frequent destinations, calendar quantiles and traffic changes, against plain counts over all rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conntrail.operators.changes import traffic_changes
from conntrail.operators.frequent import combine, heavy_values, summarise
from conntrail.plans import profiles
from conntrail.plans.cleaning import cleaned_log
from conntrail.schema import MEASURE_COLUMNS, NUMERIC_SENTINEL

FOLDERS = ["odd", "sf001", "sf01"]


def _plain_changes(times):
    """The sequential test over every minute, from the definition."""
    minutes = Counter(int(t // 60) for t in times)
    if not minutes:
        return []
    hours = Counter()
    for minute, n in minutes.items():
        hours[minute // 60] += n
    first, sums, found = min(minutes) // 60, {"rise": 0.0, "drop": 0.0}, []
    for minute in range(min(minutes), max(minutes) + 1):
        earlier = range(minute // 60 - 24, first - 1, -24)
        if not earlier:
            continue
        expected, n = sum(hours[h] for h in earlier) / (60 * len(earlier)), minutes[minute]
        for direction, away in (("rise", n - expected), ("drop", expected - n)):
            sums[direction] = max(0.0, sums[direction] + away / math.sqrt(expected + 1) - 1)
            if sums[direction] > 10:
                found.append((minute * 60, direction, n, round(expected, 9)))
                sums[direction] = 0.0
    return sorted(found)


def _found_changes(df):
    return sorted((r["t"], r["direction"], r["connections"], round(r["expected"], 9))
                  for r in df.withColumn("t", F.unix_seconds("minute")).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_in_a_capture(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    times = [r[0] for r in cleaned_log(spark, data_dir).where("dt IS NOT NULL").select(F.unix_seconds("dt")).collect()]
    assert _found_changes(profiles.traffic_changes(spark, data_dir)) == _plain_changes(times)


def test_changes_carry_over_midnight_and_silence(spark):
    # Made-up traffic of six days: steady, then a flood over midnight, then a sensor silent for a day.
    draw = random.Random(2)
    times = [m * 60 + draw.randrange(60) for m in range(6 * 1440) if not 4 * 1440 < m < 5 * 1440
             for _ in range(draw.randrange(5, 9) + 4 * (3 * 1440 - 30 < m < 3 * 1440 + 30))]
    df = spark.createDataFrame([(t,) for t in times], "t long").select(F.timestamp_seconds("t").alias("dt"))
    want = _plain_changes(times)
    assert {d for _, d, _, _ in want} == {"rise", "drop"} and len(want) > 100
    assert _found_changes(traffic_changes(df)) == want
    assert traffic_changes(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_destinations_of_a_capture(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = defaultdict(Counter)
    for row in cleaned_log(spark, data_dir).where("destination_ip IS NOT NULL").select("hour", "day", "destination_ip").collect():
        counts["hour", row["hour"]][row["destination_ip"]] += 1
        counts["day", row["day"]][row["destination_ip"]] += 1
    found = {(r["grain"], r["bucket"], r["destination_ip"]): (r["connections"], r["total"])
             for r in profiles.heavy_destinations(spark, data_dir).collect()}
    sizes = {key: sum(c.values()) for key, c in counts.items()}
    for (grain, bucket, ip), (rows, total) in found.items():
        assert total == sizes[grain, bucket]
        assert abs(rows - counts[grain, bucket][ip]) <= total / 1000 and counts[grain, bucket][ip] >= 0.009 * total
    due = {(*key, ip) for key, c in counts.items() for ip, n in c.items() if n >= 0.01 * sizes[key]}
    assert due <= set(found)


def test_heavy_values_among_very_many(spark):
    """More different values than a summary can follow; two of them are frequent, one only in one part."""
    rows = spark.range(400_000).select(
        (F.col("id") % 4).alias("part"),
        F.when(F.col("id") % 50 < 1, "always").when(F.col("id") % 200 == 53, "once")
        .when(F.col("id") % 1000 != 999, F.col("id").cast("string")).alias("v"))
    parts = summarise(rows, "v", F.col("part"))
    whole = heavy_values(combine(parts)).collect()
    assert [r["value"] for r in whole] == ["always"] and abs(whole[0]["rows"] - 8_000) <= 400
    assert whole[0]["total"] == rows.where("v IS NOT NULL").count()
    assert {(r["part"], r["value"]) for r in heavy_values(parts).collect()} == {(0, "always"), (2, "always"), (1, "once")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_by_day_and_week(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = defaultdict(list)
    for row in cleaned_log(spark, data_dir).select("day", *MEASURE_COLUMNS).collect():
        monday = row["day"] and row["day"] - dt.timedelta(days=row["day"].weekday())
        for measure in MEASURE_COLUMNS:
            if row[measure] != NUMERIC_SENTINEL:
                values["day", row["day"], measure].append(row[measure])
                values["week", monday, measure].append(row[measure])
    found = {(r["period"], r["start"], r["measure"]): r for r in profiles.measure_quantiles(spark, data_dir).collect()}
    assert set(found) == set(values)
    for key, row in found.items():
        group = sorted(values[key])
        assert row["amount"] == len(group)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below, up_to = bisect_left(group, row[name]), bisect_right(group, row[name])
            assert below < up_to and below <= (share + 0.005) * len(group) and up_to >= (share - 0.005) * len(group)
