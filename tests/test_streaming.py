"""Streaming jobs on small made-up deliveries landing one file at a time."""

from __future__ import annotations

import datetime as dt

from conntrail.streaming import ingest

LINES = "line_id long, file_name string, line_no long, line string, arrived_at timestamp"
HEADER = "ts|uid|id.orig_h|proto|label"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_redelivery_replaces_and_empty_redelivery_clears(spark, tmp_path):
    # Made-up deliveries: file a twice (the second with no records), file b once,
    # then an older copy of b that must not replace the newer one.
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t1, t2, t3, t0 = (dt.datetime(2025, 3, 3, h) for h in (1, 2, 3, 0))
    _land(spark, landing, [(0, "a", 1, HEADER, t1), (1, "a", 2, "1|C1|10.0.0.1|tcp|Benign", t1)])
    _land(spark, landing, [(2, "b", 1, HEADER, t2), (3, "b", 2, "2|C2|10.0.0.2|udp|Benign", t2),
                           (4, "b", 3, "3|C3|10.0.0.3|udp|Malicious|extra", t2)])
    schema = spark.createDataFrame([], LINES).schema
    first = {(r["file_name"], r["uid"]) for r in ingest.ingest_stream(spark, landing, out, ckpt, schema).collect()}
    assert first == {("a", "C1"), ("b", "C2")}
    _land(spark, landing, [(5, "a", 1, HEADER, t3)])
    _land(spark, landing, [(6, "b", 1, HEADER, t0), (7, "b", 2, "9|C9|10.0.0.9|udp|Benign", t0)])
    second = ingest.ingest_stream(spark, landing, out, ckpt, schema)
    assert {(r["file_name"], r["uid"]) for r in second.collect()} == {("b", "C2")}
    quarantine = ingest.quarantined_rows(spark, out, schema).collect()
    assert [(r["file_name"], r["line_no"]) for r in quarantine] == [("b", 3)]


def test_delivery_in_parts_is_parsed_as_a_whole(spark, tmp_path):
    # A made-up delivery whose second half lands first; its clean re-delivery empties the quarantine.
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t1, t2 = (dt.datetime(2025, 3, 3, h) for h in (1, 2))
    schema = spark.createDataFrame([], LINES).schema
    _land(spark, landing, [(2, "a", 3, "2|C2|10.0.0.2|udp|Benign", t1), (3, "a", 4, "3|C3|10.0.0.3|udp|Benign|extra", t1)])
    ingest.ingest_stream(spark, landing, out, ckpt, schema)
    _land(spark, landing, [(0, "a", 1, HEADER, t1), (1, "a", 2, "1|C1|10.0.0.1|tcp|Benign", t1)])
    rows = ingest.ingest_stream(spark, landing, out, ckpt, schema).collect()
    assert {(r["uid"], r["source_ip"]) for r in rows} == {("C1", "10.0.0.1"), ("C2", "10.0.0.2")}
    assert [r["line_no"] for r in ingest.quarantined_rows(spark, out, schema).collect()] == [4]
    _land(spark, landing, [(4, "a", 1, HEADER, t2), (5, "a", 2, "1|C1|10.0.0.1|tcp|Benign", t2)])
    assert ingest.ingest_stream(spark, landing, out, ckpt, schema).count() == 1
    assert ingest.quarantined_rows(spark, out, schema).count() == 0


def test_late_row_updates_its_minute(spark, tmp_path):
    from conntrail.schema import RAW_COLUMNS
    from conntrail.streaming import traffic

    def rows(items):
        out = []
        for uid, ts, label in items:
            row = {c: None for c in RAW_COLUMNS}
            row.update(uid=uid, ts=ts, label=label)
            out.append(tuple(row[c] for c in RAW_COLUMNS))
        return out

    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    raw_schema = spark.createDataFrame([], schema).schema
    # Made-up connections: two in minute 0, one in minute 2, one without a time.
    spark.createDataFrame(rows([("a", "0", "Benign"), ("b", "30", "Benign"), ("c", "150", "Benign"),
                                ("d", "-", "Benign")]), schema).coalesce(1).write.parquet(landing)
    first = traffic.traffic_per_minute_stream(spark, landing, out, ckpt, raw_schema)
    counts = {(r["minute"] is None, r["counts"]) for r in first.collect()}
    assert counts == {(False, 2), (False, 1), (True, 1)}
    # A late row for minute 0 lands after the restart.
    spark.createDataFrame(rows([("late", "45", "Benign")]), schema).coalesce(1).write.mode("append").parquet(landing)
    final = traffic.traffic_per_minute_stream(spark, landing, out, ckpt, raw_schema)
    by_minute = {(r["minute"].timestamp() if r["minute"] else None): r["counts"] for r in final.collect()}
    assert by_minute == {0.0: 3, 120.0: 1, None: 1}


def test_redelivery_takes_its_old_totals_back(spark, tmp_path):
    # Made-up deliveries: file a with an infinite measure, then again without it, then without records; file b stays.
    from conntrail.streaming import totals

    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], LINES).schema
    header = "ts|uid|orig_ip_bytes|resp_ip_bytes|label"

    def deliver(name, at, *records):
        time = dt.datetime(2025, 3, 3, at)
        _land(spark, landing, [(i, name, i + 1, line, time) for i, line in enumerate((header, *records))])
        found = totals.delivery_totals_stream(spark, landing, out, ckpt, schema).collect()
        return {(r["hour"] and r["hour"].hour, r["label"]): tuple(r)[2:] for r in found}

    first = deliver("a", 1, "1|C1|Infinity|5|Benign", "2|C2|-|7|Benign", "3700|C3|1|1|Malicious")
    assert first == {(0, "Benign"): (2, float("inf"), 12.0), (1, "Malicious"): (1, 1.0, 1.0)}
    assert deliver("b", 2, "9|C9|10|20|Benign", "-|C8|-|-|Benign") == first | {(0, "Benign"): (3, float("inf"), 32.0), (None, "Benign"): (1, 0.0, 0.0)}
    assert deliver("a", 3, "1|C1|4|5|Benign") == {(0, "Benign"): (2, 14.0, 25.0), (None, "Benign"): (1, 0.0, 0.0)}
    last = {(0, "Benign"): (1, 10.0, 20.0), (None, "Benign"): (1, 0.0, 0.0)}
    assert deliver("a", 4) == last
    assert deliver("b", 2, "9|C9|10|20|Benign", "-|C8|-|-|Benign")[0, "Benign"] == (2, 20.0, 40.0)


def test_lines_of_other_files_are_not_read(spark, tmp_path):
    path = str(tmp_path / "lines")
    schema = spark.createDataFrame([], LINES).schema
    at = dt.datetime(2025, 3, 3)
    for batch, name in enumerate("abca"):
        kept = ingest.keep_lines(spark, spark.createDataFrame([(batch, name, 1, HEADER, at)], LINES), batch, path, schema)
    assert sorted(r["line_id"] for r in kept.collect()) == [0, 3]
    assert "dynamicpruning" in kept._jdf.queryExecution().executedPlan().toString()
