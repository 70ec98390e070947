"""Times, distinct values and curve metrics on values that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conntrail.functions.time import LAST_SECOND, PLAIN_SECONDS, epoch_seconds, epoch_to_timestamp
from conntrail.operators import profiling
from conntrail.plans import logs


def test_unusable_times_are_null_and_fractions_cut(spark):
    texts = ["1740981628288687", "1e19", "1740981628.9999999999999999999", "-62135596801", "1740981628"]
    df = spark.createDataFrame([(t,) for t in texts], "ts string").select(epoch_seconds(epoch_to_timestamp(F.col("ts"))).alias("s"))
    assert [r["s"] for r in df.collect()] == [None, None, 1740981628, None, 1740981628]


def test_usual_and_unusual_spellings_of_a_time_agree(spark):
    usual = ["0", "7.", "1740981628.999999", "00000000012", "99999999999"]
    unusual = ["-0.5", "+7.0", "1.740981628999999e9", "000000000012", ".5e-3", "253402300800", "", "-", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in usual + unusual], "ts string").select(
        F.col("ts").rlike(PLAIN_SECONDS).alias("plain"), epoch_seconds(epoch_to_timestamp(F.col("ts"))).alias("s"))
    rows = df.collect()
    assert [r["s"] for r in rows] == [0, 7, 1740981628, 12, 99999999999, 0, 7, 1740981628, 12, 0, None, None, None, None, None]
    assert [bool(r["plain"]) for r in rows] == [True] * len(usual) + [False] * len(unusual)
    assert 99_999_999_999 <= LAST_SECOND


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_distinct_values_do_not_depend_on_their_text(spark, zone):
    # Both instants read 02:30 on a Berlin clock in the repeated autumn hour.
    df = spark.createDataFrame([(1761438600, 0.0), (1761442200, -0.0)], "s long, x double").select(
        F.timestamp_seconds("s").alias("t"), "x")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        exact = {r[0]: r[1] for r in profiling.distinct_counts(df).collect()}
        rough = {r[0]: r[1] for r in profiling.approx_distinct_counts(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert exact == rough == {"t": 2, "x": 1}


def test_directory_of_log_files(spark, tmp_path):
    # Made-up deliveries: the second has another field order and carriage returns.
    folder, out = tmp_path / "in", str(tmp_path / "out")
    (folder / "b").mkdir(parents=True)
    (folder / "a.log").write_text("ts|uid|id.orig_h|label\n1|C1|10.0.0.1|Benign\n1|C1|10.0.0.1|Benign\n")
    (folder / "b" / "b.log").write_text("uid|ts|label\r\nC2|2|Malicious\r\n")
    for _ in range(2):
        rows = logs.clean_log_directory(spark, str(folder), out).collect()
        assert sorted((r["uid"], r["ts"], r["source_ip"]) for r in rows) == [
            ("C1", "1", "10.0.0.1"), ("C1", "1", "10.0.0.1"), ("C2", "2", None)]
    (tmp_path / "none").mkdir()
    with pytest.raises(Exception):
        logs.clean_log_directory(spark, str(tmp_path / "none"), out)
