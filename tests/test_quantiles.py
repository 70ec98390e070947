"""Quantiles from merged daily sketches, against sorted values."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right

from conntrail.operators.quantiles import sketch_days, trailing_quantiles
from conntrail.plans.profiles import weekly_measure_quantiles

DAY = dt.datetime(2025, 3, 1)
LOG = "dt timestamp, duration double, orig_bytes double"


def test_weeks_from_daily_sketches(spark):
    draw = random.Random(4)
    rows = [(DAY + dt.timedelta(days=d, seconds=draw.randrange(86_400)), draw.lognormvariate(d / 3, 2), float(draw.randrange(4)))
            for d in (0, 1, 2, 3, 5, 6, 7, 8, 20) for _ in range(3_000)]
    odd = [(None, 1.0, 1.0), (DAY, None, math.nan), (DAY, -999999.0, None), (DAY + dt.timedelta(days=30), None, None)]
    sketches = sketch_days(spark.createDataFrame(rows + odd, LOG), measures=["duration", "orig_bytes"])
    found = trailing_quantiles(sketches).collect()
    assert len(found) == 18
    for row in found:
        first = row["day"] - dt.timedelta(days=6)
        at = 1 if row["measure"] == "duration" else 2
        values = sorted(r[at] for r in rows if first <= r[0] < row["day"] + dt.timedelta(days=1))
        assert (row["n"], row["days"]) == (len(values), len(values) // 3_000)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = bisect_left(values, row[name]) / len(values), bisect_right(values, row[name]) / len(values)
            assert low - 0.01 <= share <= high + 0.01


def test_no_days(spark):
    assert trailing_quantiles(sketch_days(spark.createDataFrame([], LOG), measures=["duration"])).collect() == []


def test_quantiles_of_a_capture(spark, sf001):
    rows = weekly_measure_quantiles(spark, sf001).collect()
    assert rows and all(r["p50"] <= r["p90"] <= r["p99"] for r in rows)
