"""Trailing frames on hand-built rows, both strategies, plus order and skew properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conntrail.operators import rolling

SCHEMA = "uid string, source_ip string, sec long, orig_pkts double"
EDGES = [
    ("a1", "A", 0, 2.0), ("a2", "A", 0, 4.0), ("a3", "A", 1, 6.0), ("a4", "A", 60, None),
    ("a5", "A", 61, 8.0), ("a6", "A", 1800, 1.0), ("a7", "A", 1801, 3.0),
    ("b1", "B", 30, 5.0), ("b2", "B", None, 2.0), ("b3", "B", None, 4.0),
    ("n1", None, 10, 7.0), ("n2", None, 20, 9.0),
]
# uid: (count_1m, sum_1m, avg_1m, count_30m)
EXPECTED = {
    "a1": (0, None, None, 0), "a2": (0, None, None, 0), "a3": (2, 6.0, 3.0, 2),
    "a4": (3, 12.0, 4.0, 3), "a5": (2, 6.0, 6.0, 4), "a6": (0, None, None, 5),
    "a7": (1, 1.0, 1.0, 4), "b1": (0, None, None, 0), "b2": (2, 6.0, 3.0, 2),
    "b3": (2, 6.0, 3.0, 2), "n1": (0, None, None, 0), "n2": (0, 7.0, 7.0, 0),
}
FEATURES = [
    rolling.RollingFeature("count_1m", "source_ip", "count", 1),
    rolling.RollingFeature("sum_1m", "orig_pkts", "sum", 1, "source_ip"),
    rolling.RollingFeature("avg_1m", "orig_pkts", "avg", 1, "source_ip"),
    rolling.RollingFeature("count_30m", "source_ip", "count", 30),
]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("dt", F.timestamp_seconds("sec")).drop("sec")


@pytest.mark.parametrize("strategy", ["per_second", "window"])
def test_frame_edges(spark, strategy):
    out = rolling.add_rolling_features(_frame(spark, EDGES), FEATURES, strategy=strategy)
    got = {r["uid"]: (r["count_1m"], r["sum_1m"], r["avg_1m"], r["count_30m"]) for r in out.collect()}
    assert got == EXPECTED


def test_presets_differ_as_written(spark):
    rows = [("r1", "A", "X", "23", 0, 40.0), ("r2", "A", "Y", "23", 10, 100.0), ("r3", "B", "X", "80", 20, 100.0)]
    df = spark.createDataFrame(
        rows, "uid string, source_ip string, destination_ip string, destination_port string, sec long, orig_ip_bytes double"
    ).withColumn("dt", F.timestamp_seconds("sec")).withColumn("orig_pkts", F.lit(1.0))
    default = {r["uid"]: r for r in rolling.add_rolling_features(df, rolling.DEFAULT_FEATURES).collect()}
    written = {r["uid"]: r for r in rolling.add_rolling_features(df, rolling.AS_WRITTEN_FEATURES).collect()}
    assert [default[u]["source_ip_avg_bytes_last_min"] for u in ("r1", "r2", "r3")] == [None, 40.0, None]
    assert [written[u]["source_ip_avg_bytes_last_min"] for u in ("r1", "r2", "r3")] == [None, None, 100.0]
    assert [default[u]["dest_ip_count_last_30_min"] for u in ("r1", "r2", "r3")] == [0, 0, 1]
    assert [written[u]["dest_ip_count_last_30_min"] for u in ("r1", "r2", "r3")] == [0, 1, 0]
    assert [default[u]["dest_port_count_last_min"] for u in ("r1", "r2", "r3")] == [0, 1, 0]
    assert [written[u]["dest_port_count_last_min"] for u in ("r1", "r2", "r3")] == [0, 0, 1]


def test_unknown_operation_is_rejected():
    with pytest.raises(ValueError):
        rolling.RollingFeature("x", "source_ip", "max")


def test_hot_key_spans_chunks(spark):
    # One source over three hours, several rows per second: the chunked
    # per-second plan must agree with the plain window everywhere.
    df = spark.range(0, 20000).select(
        F.col("id").cast("string").alias("uid"),
        F.lit("172.16.0.99").alias("source_ip"),
        F.timestamp_seconds((F.col("id") * 7919) % 10800).alias("dt"),
        (F.col("id") % 5).cast("double").alias("orig_pkts"),
    )
    feats = rolling.SOURCE_ACTIVITY + [rolling.RollingFeature("avg", "orig_pkts", "avg", 30, "source_ip")]
    a = rolling.add_rolling_features(df, feats, strategy="per_second")
    b = rolling.add_rolling_features(df, feats, strategy="window")
    cols = ["uid", "source_ip_count_last_min", "source_ip_count_last_30_min", F.round("avg", 9).alias("avg")]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.count() == 20000


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 4000))),
                min_size=1, max_size=40))
def test_strategies_agree_and_ignore_order(spark, rows):
    data = [(str(i), k, t, float(i % 3)) for i, (k, t) in enumerate(rows)]
    df = _frame(spark, data)
    a = {r["uid"]: tuple(r[f.name] for f in FEATURES) for r in rolling.add_rolling_features(df, FEATURES).collect()}
    shuffled = _frame(spark, list(reversed(data)))
    b = {r["uid"]: tuple(r[f.name] for f in FEATURES)
         for r in rolling.add_rolling_features(shuffled, FEATURES, strategy="window").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][3] == b[k][3]
        for x, y in zip(a[k][1:3], b[k][1:3]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_later_rows_do_not_change_earlier_counts(spark):
    base = [("1", "A", 100, 1.0), ("2", "A", 130, 1.0)]
    later = base + [("3", "A", 500, 1.0)]
    a = {r["uid"]: r["count_1m"] for r in rolling.add_rolling_features(_frame(spark, base), FEATURES).collect()}
    b = {r["uid"]: r["count_1m"] for r in rolling.add_rolling_features(_frame(spark, later), FEATURES).collect()}
    assert all(a[k] == b[k] for k in a)


def test_source_preset(spark):
    df = _frame(spark, EDGES)
    preset = {r["uid"]: r["source_ip_count_last_30_min"] for r in rolling.source_activity(df).collect()}
    assert preset == {k: v[3] for k, v in EXPECTED.items()}


def test_rows_are_not_sorted_for_each_of_several_keys(spark):
    df = spark.createDataFrame(
        [("a", "b", "80", 1.0, 2.0, 60), ("a", "c", "80", 3.0, 4.0, 90)],
        "source_ip string, destination_ip string, destination_port string, orig_ip_bytes double, orig_pkts double, s long",
    ).withColumn("dt", F.timestamp_seconds("s"))
    out = rolling.add_rolling_features(df, rolling.DEFAULT_FEATURES)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 3 and "SortMergeJoin" not in plan
    last = out.orderBy("s").collect()[1]
    assert (last["source_ip_count_last_min"], last["dest_ip_count_last_min"], last["dest_port_count_last_min"]) == (1, 0, 1)
