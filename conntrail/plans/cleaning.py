"""Cleaning jobs over a data folder holding ``conn_log`` (and ``holdout_log``).

Each job takes the session and the folder and returns a DataFrame. The step
jobs show one cleaning step on its own; ``cleaned_table`` runs the whole
cleaning and stores the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conntrail.operators import cleaning as ops
from conntrail.schema import MEASURE_COLUMNS, MODEL_CATEGORIES
from conntrail.sources.parquet import write_parquet
from conntrail.sources.tables import read_raw_log
from conntrail.storage import table_path

MAIN_LOG = "conn_log"
HOLDOUT_LOG = "holdout_log"


def cleaned_log(spark: SparkSession, data_dir: str, name: str = MAIN_LOG) -> DataFrame:
    """The cleaned rows of one capture, as a lazy plan (nothing stored)."""
    return ops.clean_connections(read_raw_log(spark, data_dir, name))


def cleaned_table(spark: SparkSession, data_dir: str, name: str = MAIN_LOG) -> DataFrame:
    """Clean a capture and store it as Parquet, replacing an earlier version.

    The raw log is read with every column as text; the store refuses a target
    that the job itself reads.
    """
    path = table_path(spark, f"cleaned_{name}", data_dir)
    write_parquet(cleaned_log(spark, data_dir, name), path)
    return spark.read.parquet(path)


def renamed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with plain endpoint names."""
    return ops.rename_endpoints(read_raw_log(spark, data_dir, MAIN_LOG))


def static_free_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log without the four placeholder columns."""
    return ops.drop_columns(read_raw_log(spark, data_dir, MAIN_LOG))


def unmarked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with the missing marker turned into NULL."""
    return ops.null_marker(read_raw_log(spark, data_dir, MAIN_LOG))


def log_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven measures read as numbers, unreadable ones NULL."""
    raw = read_raw_log(spark, data_dir, MAIN_LOG).select("uid", *MEASURE_COLUMNS)
    return ops.cast_measures(raw)


def filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing category values replaced by the token 'missing'."""
    raw = read_raw_log(spark, data_dir, MAIN_LOG).select("uid", *MODEL_CATEGORIES, "label")
    return ops.fill_categorical(raw)


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures read as numbers with missing ones set to the sentinel."""
    return ops.fill_numeric(log_measures(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start time as a timestamp and back as whole epoch seconds."""
    raw = read_raw_log(spark, data_dir, MAIN_LOG).select("uid", "ts")
    return raw.transform(ops.add_event_time).transform(ops.add_epoch_second)


def time_bucket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start time and its day, hour, minute and second buckets."""
    raw = read_raw_log(spark, data_dir, MAIN_LOG).select("uid", "ts")
    return raw.transform(ops.add_event_time).transform(ops.time_buckets).drop("ts")
