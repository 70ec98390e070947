"""Profile and report jobs over the main capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.functions.time import time_bucket
from conntrail.operators import changes, endpoints, frequent, labels, profiling, quantiles
from conntrail.plans.cleaning import HOLDOUT_LOG, MAIN_LOG, cleaned_log
from conntrail.schema import MODEL_CATEGORIES, POSITIVE_LABEL
from conntrail.sources.tables import read_raw_log
from conntrail.storage import materialize

SHARE_COLUMNS = ("proto", "service", "conn_state", "history", "label")
PREVIEW_ROWS = 20


def capture_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest connection start time."""
    return profiling.time_range(cleaned_log(spark, data_dir))


def cleaned_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every cleaned column."""
    return profiling.distinct_counts(cleaned_log(spark, data_dir))


def cleaned_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct estimates of every cleaned column, in one pass."""
    return profiling.approx_distinct_counts(cleaned_log(spark, data_dir))


def raw_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns holding one value apart from NULLs, before '-' is NULL."""
    return profiling.constant_columns(read_raw_log(spark, data_dir, MAIN_LOG))


def raw_without_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log without its constant columns, every row kept."""
    return profiling.prune_constant_columns(read_raw_log(spark, data_dir, MAIN_LOG))


def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells ('-', NULL or NaN text) in every raw column."""
    return profiling.missing_counts(read_raw_log(spark, data_dir, MAIN_LOG))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct texts, missing cells and constancy of every raw column."""
    return profiling.column_profile(read_raw_log(spark, data_dir, MAIN_LOG))


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct label values of the cleaned log."""
    return profiling.distinct_values(cleaned_log(spark, data_dir), "label")


def benign_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections labelled exactly 'Benign'."""
    df = cleaned_log(spark, data_dir)
    return profiling.count_where(df, F.col("label") == POSITIVE_LABEL, "benign_rows")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance: rows per label value."""
    return profiling.value_counts(cleaned_log(spark, data_dir), "label")


def traffic_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per label in every day, hour and minute."""
    return profiling.traffic_over_time(cleaned_log(spark, data_dir))


def label_by_conn_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels across connection states."""
    return profiling.label_by_category(cleaned_log(spark, data_dir), "conn_state", "label")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each value of five categorical columns."""
    return profiling.value_shares(cleaned_log(spark, data_dir), SHARE_COLUMNS)


def common_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses seen as both source and destination."""
    return endpoints.common_endpoints(cleaned_log(spark, data_dir))


def endpoint_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the source, destination and shared address sets."""
    return endpoints.endpoint_overlap(cleaned_log(spark, data_dir))


def source_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources ranked by connections made."""
    return profiling.frequency_rank(cleaned_log(spark, data_dir), "source_ip")


def first_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 connections in time order (NULL times first), then by uid."""
    order = [F.col("dt").asc_nulls_first(), F.col("uid").asc_nulls_first()]
    return profiling.first_rows(
        cleaned_log(spark, data_dir), order, PREVIEW_ROWS, ["uid", "dt", "source_ip", "label"]
    )


def benign_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly connections and the share labelled benign."""
    return profiling.share_by_bucket(cleaned_log(spark, data_dir), "hour")


def labelled_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with the binary target."""
    df = labels.binary_label(cleaned_log(spark, data_dir))
    return df.select("uid", "label", "good")


def host_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's host-disjoint split by source prefix."""
    df = labels.split_by_prefix(cleaned_log(spark, data_dir))
    return df.select("uid", "source_ip", "split")


def benign_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections labelled exactly 'Benign'."""
    return labels.filter_label(cleaned_log(spark, data_dir)).select("uid", "source_ip", "dt", "label")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign and other connections in the train, test and unassigned sets."""
    df = cleaned_log(spark, data_dir).transform(labels.split_by_prefix).transform(labels.binary_label)
    return df.groupBy("split", "good").agg(F.count(F.lit(1)).alias("rows"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category frequencies in the main and holdout captures side by side."""
    def counts(name: str, alias: str) -> DataFrame:
        df = cleaned_log(spark, data_dir, name)
        return (
            profiling.long_form(df, MODEL_CATEGORIES)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias(alias))
        )

    main, holdout = counts(MAIN_LOG, "main_count"), counts(HOLDOUT_LOG, "holdout_count")
    joined = main.join(
        holdout,
        (main["column_name"] == holdout["column_name"]) & main["value"].eqNullSafe(holdout["value"]),
        "full",
    )
    return joined.select(
        F.coalesce(main["column_name"], holdout["column_name"]).alias("column_name"),
        F.coalesce(main["value"], holdout["value"]).alias("value"),
        F.coalesce("main_count", F.lit(0)).cast("long").alias("main_count"),
        F.coalesce("holdout_count", F.lit(0)).cast("long").alias("holdout_count"),
    )


def repeated_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection ids that occur more than once: their rows, how many of them
    are exact copies of another row, and how many distinct labels they carry
    (re-emitted records change the label)."""
    return profiling.repeated_keys(cleaned_log(spark, data_dir), "uid", "label")


def weekly_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of every measure in the week up to each day, to set alarm limits by."""
    return quantiles.trailing_quantiles(materialize(quantiles.sketch_days(cleaned_log(spark, data_dir)), "daily-sketches"))


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme size of connections per day and week, to follow their growth."""
    days = quantiles.sketch_days(cleaned_log(spark, data_dir), size=quantiles.FINE_SIZE, untimed=True)
    return quantiles.calendar_quantiles(materialize(days, "fine-daily-sketches"))


def heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destinations that take at least a hundredth of an hour's or day's connections, to see what a network talks to."""
    hours = materialize(frequent.summarise(cleaned_log(spark, data_dir), "destination_ip", F.col("hour")), "hourly-destinations")
    days = frequent.combine(hours, time_bucket("day", F.col("hour")).alias("bucket"))
    both = hours.withColumnRenamed("hour", "bucket").withColumn("grain", F.lit("hour")).unionByName(days.withColumn("grain", F.lit("day")))
    return frequent.heavy_values(both).select(
        "grain", "bucket", F.col("value").alias("destination_ip"), F.col("rows").alias("connections"), "total")


def traffic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which traffic rises or drops against earlier days, to notice scan campaigns and silent sensors."""
    return changes.traffic_changes(cleaned_log(spark, data_dir))
