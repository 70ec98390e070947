"""Hourly traffic totals kept current while log files land.

Every file keeps totals of its own. When it is delivered again they are
replaced, so its old rows are taken back without subtracting anything: a sum
that had become infinite recovers, and a group without rows disappears. The
report adds up these small totals and never reads lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.plans.logs import clean_records, latest_records
from conntrail.schema import DEFAULT_LAYOUT
from conntrail.streaming import changelog
from conntrail.streaming.ingest import keep_lines
from conntrail.streaming.sources import landing_stream, run_until_caught_up

SUMS = {"sent_bytes": "orig_ip_bytes", "received_bytes": "resp_ip_bytes"}
FILE_TOTALS = (
    T.StructType().add("file_name", "string").add("hour", "timestamp").add("label", "string")
    .add("connections", "long").add("sent_bytes", "double").add("received_bytes", "double"))


def hourly_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Connections and bytes per hour and label of cleaned rows; missing measures add nothing."""
    known = {name: F.when(F.col(c) != DEFAULT_LAYOUT.sentinel, F.col(c)) for name, c in SUMS.items()}
    return rows.groupBy(*keys, "hour", "label").agg(
        F.count(F.lit(1)).alias("connections"), *(F.coalesce(F.sum(v), F.lit(0.0)).alias(name) for name, v in known.items()))


def delivery_totals_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Totals over the latest delivery of every file landed so far.

    A delivery may land in parts. A replayed batch replaces what its first
    attempt stored, so no delivery counts twice.
    """
    base = output.rstrip("/")
    lines_path, totals_path = f"{base}/lines", f"{base}/totals"
    changelog.write_batch(spark.createDataFrame([], FILE_TOTALS), totals_path, -1)

    def update(batch: DataFrame, batch_id: int) -> None:
        files = keep_lines(spark, batch, batch_id, lines_path, schema)
        records = latest_records(files).where(F.col("kind") != "too_many_fields")
        totals = hourly_totals(clean_records(records), "file_name")
        # A file whose latest delivery holds no records is stored without totals, which takes back earlier ones.
        changelog.write_batch(batch.select("file_name").distinct().join(totals, "file_name", "left"), totals_path, batch_id)

    run_until_caught_up(landing_stream(spark, landing, schema, files_per_trigger).writeStream.foreachBatch(update), checkpoint)
    return current_totals(spark, output)


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """hour, label, connections, sent_bytes and received_bytes from the stored totals of each file."""
    stored = changelog.read_batches(spark, f"{output.rstrip('/')}/totals", FILE_TOTALS)
    latest = stored.groupBy("file_name").agg(F.max(changelog.BATCH).alias(changelog.BATCH))
    current = stored.join(latest, ["file_name", changelog.BATCH], "left_semi").where(F.col("connections").isNotNull())
    return current.groupBy("hour", "label").agg(*(F.sum(c).alias(c) for c in ("connections", *SUMS)))
