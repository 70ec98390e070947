"""Feature jobs: trailing activity per source, destination address and port."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.functions.time import epoch_seconds
from conntrail.operators import contacts, rolling
from conntrail.plans.cleaning import MAIN_LOG, cleaned_log
from conntrail.sources.parquet import write_parquet
from conntrail.storage import table_path

BURST_THRESHOLD = 1000


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[rolling.RollingFeature],
    name: str = MAIN_LOG,
    strategy: str = "per_second",
) -> DataFrame:
    """Cleaned rows of one capture with the given trailing features (lazy)."""
    return rolling.add_rolling_features(cleaned_log(spark, data_dir, name), features, strategy=strategy)


def _stored(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    path = table_path(spark, name, data_dir)
    write_parquet(df, path)
    return spark.read.parquet(path)


def source_activity_table(spark: SparkSession, data_dir: str, name: str = MAIN_LOG) -> DataFrame:
    """Cleaned rows plus connections per source in the previous 1 and 30
    minutes, stored as a Parquet feature table."""
    df = feature_rows(spark, data_dir, rolling.SOURCE_ACTIVITY, name)
    return _stored(spark, df, f"source_activity_{name}", data_dir)


def rolling_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows plus all ten activity features, stored as Parquet."""
    df = feature_rows(spark, data_dir, rolling.DEFAULT_FEATURES)
    return _stored(spark, df, "rolling_features", data_dir)


def rolling_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older keying of eight activity columns, kept to reproduce earlier feature tables."""
    return feature_rows(spark, data_dir, rolling.AS_WRITTEN_FEATURES)


def _narrow(spark: SparkSession, data_dir: str, key: str, features) -> DataFrame:
    df = feature_rows(spark, data_dir, features)
    return df.select("uid", key, "dt", *[f.name for f in features])


def source_avg_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean IP bytes sent by the same source in the previous 1 and 30 minutes."""
    return _narrow(spark, data_dir, "source_ip", rolling.SOURCE_AVG_BYTES)


def source_avg_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean packets sent by the same source in the previous 1 and 30 minutes."""
    return _narrow(spark, data_dir, "source_ip", rolling.SOURCE_AVG_PACKETS)


def source_bytes_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total IP bytes sent by the same source in the previous 1 and 30 minutes."""
    return _narrow(spark, data_dir, "source_ip", rolling.SOURCE_SUM_BYTES)


def destination_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier connections to the same destination address."""
    return _narrow(spark, data_dir, "destination_ip", rolling.DESTINATION_IP_ACTIVITY)


def destination_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier connections to the same destination port."""
    return _narrow(spark, data_dir, "destination_port", rolling.DESTINATION_PORT_ACTIVITY)


def burst_connections(spark: SparkSession, data_dir: str, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Connections whose source made more than ``threshold`` connections in
    the minute before them.

    Every row of a source and second shares its counts, so the threshold is
    applied to the per-second table first; only the (source, second) pairs
    in a burst are joined back to their rows.
    """
    rows = cleaned_log(spark, data_dir).where(F.col("source_ip").isNotNull())
    per_second = rolling.per_second_features(rows, "source_ip", rolling.SOURCE_ACTIVITY)
    bursts = rolling.filter_bursts(per_second, threshold=threshold).select(
        F.col("source_ip").alias("__src"), F.col("second").alias("__sec"),
        "source_ip_count_last_min", "source_ip_count_last_30_min",
    )
    keyed = rows.withColumn("__t", epoch_seconds(F.col("dt")))
    joined = keyed.join(
        bursts, (F.col("source_ip") == F.col("__src")) & F.col("__t").eqNullSafe(F.col("__sec"))
    )
    return joined.select("uid", "source_ip", "dt", "source_ip_count_last_min", "source_ip_count_last_30_min")


def peak_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: connections, peak one-minute activity, first and last seen."""
    # Every row of a source and second shares its features, so the report
    # reads the per-second table and never joins features back to the rows.
    rows = cleaned_log(spark, data_dir).where(F.col("source_ip").isNotNull())
    per_second = rolling.per_second_features(rows, "source_ip", rolling.SOURCE_ACTIVITY[:1])
    return per_second.groupBy("source_ip").agg(
        F.sum("rows").alias("connections"),
        F.max("source_ip_count_last_min").alias("peak_last_min"),
        F.timestamp_seconds(F.min("second")).alias("first_seen"),
        F.timestamp_seconds(F.max("second")).alias("last_seen"),
    )


def source_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows plus how many addresses and ports their source contacted in
    the previous 1 and 30 minutes, which exposes scans; stored as Parquet."""
    df = contacts.add_fan_out(
        cleaned_log(spark, data_dir),
        {"distinct_dest_ips": "destination_ip", "distinct_dest_ports": "destination_port"},
        {"last_min": 1, "last_30_min": 30})
    return _stored(spark, df, "source_fan_out", data_dir)


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's labelled connections merged into episodes, for incident review."""
    return contacts.attack_episodes(cleaned_log(spark, data_dir))


def beaconing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each source contacts each destination; malware calls its server like clockwork."""
    return contacts.beaconing_channels(cleaned_log(spark, data_dir))
