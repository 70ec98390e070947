"""Cleaning a small dirty log built here (rows are invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conntrail.operators import cleaning, labels
from conntrail.schema import MEASURE_COLUMNS, RAW_COLUMNS
from conntrail.sources.delimited import read_delimited

HEADER = (
    "ts|uid|id.orig_h|id.orig_p|id.resp_h|id.resp_p|proto|service|duration|orig_bytes|resp_bytes|"
    "conn_state|local_orig|local_resp|missed_bytes|history|orig_pkts|orig_ip_bytes|resp_pkts|"
    "resp_ip_bytes|tunnel_parents|label"
)
LINES = [
    "1704153599.999999|C-1|10.0.0.1|40000|203.0.113.5|80|tcp|http|1.5|120|300|SF|-|-|0|ShADadFf|4|280|3|420|-|Benign",
    "1704153600.000001|C-2|100.64.0.2|40001|10.0.0.1|23|tcp|-|-|-|-|S0|-|-|0|S|1|40|0|0|-|Malicious",
    "1704153601|C-3|192.168.0.3|40002|203.0.113.5|53|udp|dns|oops|NaN||SF|-|-|0|-|1|60|1|90|-|-",
    "-|C-4|-|-|-|-|-|-|0|0|0|-|-|-|0|-|0|0|0|0|-|benign",
]


@pytest.fixture
def log_dir(tmp_path):
    # Two delimited files, each with its header, as a capture tool delivers them.
    (tmp_path / "a.log").write_text(HEADER + "\n" + "\n".join(LINES[:2]) + "\n")
    (tmp_path / "b.log").write_text(HEADER + "\n" + "\n".join(LINES[2:]) + "\n")
    return tmp_path


def test_directory_scan_keeps_every_row(spark, log_dir):
    raw = read_delimited(spark, str(log_dir))
    assert raw.count() == 4
    assert "id.orig_h" in raw.columns
    assert all(t == "string" for _, t in raw.dtypes)


def test_clean_connections_on_dirty_rows(spark, log_dir):
    raw = read_delimited(spark, str(log_dir))
    out = cleaning.clean_connections(raw).transform(labels.binary_label).transform(labels.split_by_prefix)
    rows = {r["uid"]: r for r in out.collect()}
    assert rows["C-1"]["dt"] == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert rows["C-2"]["dt"] == dt.datetime(2024, 1, 2, 0, 0, 0)
    assert rows["C-2"]["service"] == "missing"
    assert rows["C-2"]["duration"] == -999999.0
    assert rows["C-3"]["duration"] == -999999.0
    assert rows["C-3"]["orig_bytes"] == -999999.0
    assert rows["C-3"]["resp_bytes"] == -999999.0
    assert rows["C-3"]["history"] is None
    assert rows["C-3"]["label"] == "missing"
    assert rows["C-4"]["dt"] is None and rows["C-4"]["day"] is None
    assert rows["C-4"]["label"] == "benign"
    assert [rows[u]["good"] for u in ("C-1", "C-2", "C-3", "C-4")] == [1, 0, 0, 0]
    assert [rows[u]["split"] for u in ("C-1", "C-2", "C-3", "C-4")] == ["test", "test", "train", "neither"]
    assert "local_orig" not in out.columns and "source_ip" in out.columns


def test_cleaning_has_no_shuffle(spark, log_dir):
    raw = read_delimited(spark, str(log_dir))
    plan = cleaning.clean_connections(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_measure_reading(spark):
    values = [" 42", "1.5e3", "0x1F", "Infinity", "NaN", "", "1.5d", "-1", "42 ", None, "-", "oops"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "uid string, duration string")
    read = {r["uid"]: r["duration"] for r in cleaning.cast_measures(df, ["duration"]).collect()}
    got = [read[str(i)] for i in range(len(values))]
    assert got[0] == 42.0 and got[1] == 1500.0 and got[2] is None and got[3] == float("inf")
    assert got[4] != got[4]  # NaN reads as NaN
    assert got[5] is None and got[6] is None and got[7] == -1.0 and got[8] == 42.0
    assert got[9] is None and got[10] is None and got[11] is None
    filled = cleaning.fill_numeric(cleaning.cast_measures(df, ["duration"]), ["duration"])
    f = {r["uid"]: r["duration"] for r in filled.collect()}
    assert f["4"] == -999999.0 and f["3"] == float("inf") and f["5"] == -999999.0


def test_epoch_forms(spark):
    df = spark.createDataFrame(
        [("1740981628.288687",), ("1.740981628e+09",), ("1740981628",), ("-",), (" 1740981628.9",)], "ts string"
    )
    out = [r["dt"] for r in df.select(cleaning.epoch_to_timestamp(F.col("ts")).alias("dt")).collect()]
    want = dt.datetime(2025, 3, 3, 6, 0, 28)
    assert out == [want, want, want, None, want]


def test_time_buckets_ignore_session_zone(spark):
    df = spark.createDataFrame([("1704153599.5",)], "ts string").transform(cleaning.add_event_time)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.transform(cleaning.time_buckets).select(F.unix_seconds("day").alias("d"), F.unix_seconds("hour").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == 1704067200 and row["h"] == 1704150000


def test_select_columns(spark, log_dir):
    from pyspark.sql import types as T

    cleaned = cleaning.clean_connections(read_delimited(spark, str(log_dir)))
    assert cleaning.select_columns(cleaned, ["uid", "dt"]).columns == ["uid", "dt"]
    assert cleaning.select_columns(cleaned, positions=slice(2, -1)).columns == cleaned.columns[2:-1]
    assert "label" not in cleaning.select_columns(cleaned, exclude=["label"]).columns
    no_time = cleaning.select_columns(cleaned, exclude_types=(T.TimestampType,)).columns
    assert "dt" not in no_time and "hour" not in no_time and "uid" in no_time

CELL = st.one_of(
    st.none(), st.just("-"), st.just(""), st.just("NaN"), st.just(" 42"), st.just("1.5e3"), st.just("0x1F"),
    st.text(alphabet="0123456789.-+eE abc", max_size=8),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(*[CELL] * 4), min_size=1, max_size=25))
def test_cleaning_keeps_rows_and_types(spark, cells):
    # Made-up rows: random text in the time, one measure and two categories.
    rows = []
    for i, (ts, dur, proto, label) in enumerate(cells):
        row = {c: None for c in RAW_COLUMNS}
        row.update(uid=f"C{i}", ts=ts, duration=dur, proto=proto, label=label)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = cleaning.clean_connections(df)
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        for m in MEASURE_COLUMNS:
            assert isinstance(r[m], float) and r[m] == r[m]
        assert r["proto"] is not None and r["label"] is not None
        assert (r["dt"] is None) == (r["day"] is None)


def test_mismatched_headers_are_rejected(spark, tmp_path):
    # Two made-up files whose headers name the fields differently.
    (tmp_path / "a.log").write_text("ts|uid\n1|C1\n")
    (tmp_path / "b.log").write_text("uid|ts\nC2|2\n")
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path)).collect()
    loose = read_delimited(spark, str(tmp_path), strict_header=False)
    assert loose.count() == 2


def test_empty_input_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_delimited(spark, [])
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path / "empty")).collect()
