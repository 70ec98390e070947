"""Load delivered log files continuously, a re-delivery replacing the file's rows.

A delivery may land in several files and several micro-batches, in any order.
Landed lines are therefore kept, and whenever lines of a file name land, its
latest delivery is parsed again as a whole by its own header. Cleaned rows are
stored partitioned by file name and written with dynamic partition overwrite,
so loading a file again replaces exactly that file's rows, and a replayed
batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.plans.logs import clean_records, latest_records
from conntrail.schema import DEFAULT_LAYOUT
from conntrail.sources import log_lines as parse
from conntrail.streaming import changelog
from conntrail.streaming.sources import landing_stream, run_until_caught_up


def keep_lines(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, schema: T.StructType) -> DataFrame:
    """Store the lines of a micro-batch; returns all lines landed so far of the files it touches.

    Lines are stored by file name, so those of other files are not read.
    """
    changelog.write_batch(batch.repartition("file_name"), path, batch_id, by=["file_name"])
    landed = changelog.read_batches(spark, path, schema).where(F.col(changelog.BATCH) <= int(batch_id))
    touched = landed.where(F.col(changelog.BATCH) == int(batch_id)).select("file_name").distinct()
    return landed.drop(changelog.BATCH).join(F.broadcast(touched), "file_name", "left_semi")


def _by_file(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def ingest_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Cleaned records of the latest delivery of every file name landed so far."""
    base = output.rstrip("/")
    lines_path, table_path, quarantine_path = f"{base}/lines", f"{base}/table", f"{base}/quarantine"

    # An empty entry before the first batch, so the store always exists.
    changelog.write_batch(spark.createDataFrame([], schema), lines_path, -1, by=["file_name"])

    def load(batch: DataFrame, batch_id: int) -> None:
        records = latest_records(keep_lines(spark, batch, batch_id, lines_path, schema))
        good = clean_records(records.where(F.col("kind") != "too_many_fields"), keep=("arrived_at",))
        _by_file(good, table_path)
        bad = records.where(F.col("kind") == "too_many_fields").select("file_name", "arrived_at", "line_no", "text")
        _by_file(bad, quarantine_path)

    writer = landing_stream(spark, landing, schema, files_per_trigger).writeStream.foreachBatch(load)
    run_until_caught_up(writer, checkpoint)
    empty = spark.createDataFrame([], schema)
    table_schema = clean_records(parse.records_by_header(parse.classify_lines(empty)), keep=("arrived_at",)).schema
    rows = _latest(spark, table_path, lines_path, table_schema, schema)
    return rows.select("file_name", "line_no", *DEFAULT_LAYOUT.cleaned_columns())


def quarantined_rows(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Records set aside from each file's latest delivery: file_name, line_no and text."""
    base = output.rstrip("/")
    stored = T.StructType([schema[c] for c in ("file_name", "arrived_at", "line_no")]).add("text", "string")
    return _latest(spark, f"{base}/quarantine", f"{base}/lines", stored, schema).select("file_name", "line_no", "text")


def _latest(spark: SparkSession, path: str, lines_path: str, stored: T.StructType, schema: T.StructType) -> DataFrame:
    """Stored rows that come from the latest delivery of their file.

    A delivery that brought no such rows leaves the folder of an earlier one
    behind; its rows are left out here. The schema is given so that file names
    stay text instead of being read back from the partition folders as numbers.
    """
    df = spark.read.schema(stored).option("basePath", path).parquet(path)
    latest = changelog.read_batches(spark, lines_path, schema).groupBy("file_name").agg(
        F.max("arrived_at").alias("__latest")
    )
    # One row per delivered file name.
    return df.join(latest, "file_name").where(F.col("arrived_at") == F.col("__latest"))
