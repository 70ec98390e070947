"""Reports whose answers are written down in the test: ranking, endpoint sets,
previews, log lines and the sketch estimate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conntrail.operators import endpoints, profiling
from conntrail.operators.ranking import global_position
from conntrail.plans import logs, profiles
from conntrail.sources import log_lines


def test_global_position_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 37 % 5000).alias("v"))
    out = global_position(df, [F.col("v").desc()], "pos").collect()
    assert sorted((r["pos"], r["v"]) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_frequency_rank_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), ("c",)], "source_ip string")
    ranks = {r["source_ip"]: (r["connections"], r["rank"]) for r in profiling.frequency_rank(df, "source_ip").collect()}
    assert ranks == {"a": (2, 1), "b": (2, 2), "c": (1, 3), None: (1, 4)}


def test_endpoints_exclude_null(spark):
    df = spark.createDataFrame(
        [("x", "y"), ("y", None), (None, "z"), ("z", "x"), (None, None)], "source_ip string, destination_ip string"
    )
    common = sorted(r["source_ip"] for r in endpoints.common_endpoints(df).collect())
    assert common == ["x", "y", "z"]
    overlap = endpoints.endpoint_overlap(df).first()
    assert tuple(overlap) == (4, 4, 3)


def test_constant_columns_rules(spark):
    df = spark.createDataFrame(
        [("-", None, "a", "1"), ("-", None, "b", None), (None, None, "a", "1")], "k string, n string, v string, w string"
    )
    found = {r["column_name"]: r["value"] for r in profiling.constant_columns(df).collect()}
    assert found == {"k": "-", "w": "1"}
    assert profiling.prune_constant_columns(df).columns == ["n", "v"]


def test_missing_counts_rules(spark):
    df = spark.createDataFrame([("-",), (" nan ",), ("",), (None,), ("NaN",), ("x",)], "c string")
    assert profiling.missing_counts(df).first()["missing_count"] == 4


def test_log_line_parsing(spark):
    t1, t2 = dt.datetime(2025, 3, 3, 12), dt.datetime(2025, 3, 3, 13)
    # A made-up delivery and its re-delivery; the old header lacks detailed-label.
    rows = [
        (0, "f", 1, "ts|uid|proto\r", t1), (1, "f", 2, "1|C1|tcp\r", t1), (2, "f", 3, "", t1),
        (3, "f", 4, "#close|x", t1), (4, "f", 5, "2|C2|tcp|extra", t1), (5, "f", 6, "3|", t1),
        (6, "f", 7, "ts|uid|proto", t1),
        (7, "f", 1, "ts|uid|proto|detailed-label", t2), (8, "f", 2, "4|C4||PortScan", t2),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string, arrived_at timestamp")
    kinds = {r["line_id"]: (r["kind"], r["field_count"], r["latest_delivery"])
             for r in log_lines.classify_lines(lines).collect()}
    assert kinds[0] == ("header", 3, False) and kinds[1] == ("record", 3, False)
    assert kinds[2][0] == "blank" and kinds[3][0] == "comment"
    assert kinds[4] == ("too_many_fields", 4, False) and kinds[5] == ("too_few_fields", 2, False)
    assert kinds[6][0] == "header" and kinds[7] == ("header", 4, True)
    recs = {(r["arrived_at"], r["line_no"]): r for r in log_lines.records_by_header(log_lines.classify_lines(lines)).collect()}
    assert recs[(t1, 2)]["uid"] == "C1" and recs[(t1, 2)]["detailed_label"] is None
    assert recs[(t1, 6)]["uid"] is None and recs[(t1, 6)]["ts"] == "3"
    assert recs[(t1, 5)]["proto"] == "tcp"
    assert recs[(t2, 2)]["proto"] is None and recs[(t2, 2)]["detailed_label"] == "PortScan"


def test_sketch_estimates(spark, sf01):
    exact = {r["column_name"]: r["distinct_count"] for r in profiles.cleaned_distinct_counts(spark, sf01).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in profiles.cleaned_approx_distinct_counts(spark, sf01).collect()}
    assert exact.keys() == approx.keys() and len(exact) == 24
    for name, n in exact.items():
        if n < 100:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.1 * n, name


def test_label_by_category_wide(spark):
    df = spark.createDataFrame([("SF", "Benign"), ("SF", "Malicious"), ("S0", "Malicious"), ("SF", "Benign")],
                               "conn_state string, label string")
    wide = {r["conn_state"]: (r["Benign"], r["Malicious"]) for r in profiling.label_by_category(df, wide=True).collect()}
    assert wide == {"SF": (2, 1), "S0": (0, 1)}


def test_sorts(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "v string, count long")
    assert [r["v"] for r in profiling.sort_by_frequency(df, "v").collect()] == ["c", "a", "b"]


def test_bursts_from_per_second_table(spark, odd):
    from rowcompare import spark_rows
    from conntrail.operators import rolling
    from conntrail.plans import features

    got = features.burst_connections(spark, odd, 50)
    want = rolling.filter_bursts(features.feature_rows(spark, odd, rolling.SOURCE_ACTIVITY), threshold=50)
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_sort_by_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 3, 7), "b"), (None, "a"), (dt.datetime(2025, 3, 3, 6), "b"), (dt.datetime(2025, 3, 3, 6), "a")],
        "bucket timestamp, label string",
    )
    got = [(r["bucket"], r["label"]) for r in profiling.sort_by_time(df).collect()]
    assert got == [(None, "a"), (dt.datetime(2025, 3, 3, 6), "a"), (dt.datetime(2025, 3, 3, 6), "b"),
                   (dt.datetime(2025, 3, 3, 7), "b")]


def test_report_on_one_file(spark, tmp_path):
    # A made-up capture file with dotted header names.
    lines = ["ts|uid|id.orig_h|proto|service|conn_state|history|label", "1|C1|a|tcp||SF|S|Benign", "2|C2|a|udp|-|SF|S|Malicious", "3600|C3|a|tcp|-|SF|D|Benign"]
    (tmp_path / "capture.log").write_text("\n".join(lines))
    rows = [tuple(r) for r in logs.report_on_file(spark, str(tmp_path / "capture.log")).orderBy("position").collect()]
    hour = lambda h: dt.datetime.fromtimestamp(3600 * h)
    assert rows == [
        (1, "static", None, "id_orig_h", 3), (2, "static", None, "service", 2), (3, "static", None, "conn_state", 3),
        (4, "hour", hour(0), "Benign", 1), (5, "hour", hour(0), "Malicious", 1), (6, "hour", hour(1), "Benign", 1),
        (7, "proto", None, "tcp", 2), (8, "proto", None, "udp", 1), (9, "service", None, "missing", 3), (10, "conn_state", None, "SF", 3),
        (11, "history", None, "S", 2), (12, "history", None, "D", 1), (13, "label", None, "Benign", 2), (14, "label", None, "Malicious", 1)]
