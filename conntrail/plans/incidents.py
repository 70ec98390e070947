"""Jobs for incident response: load, causes and spread of attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.functions.time import epoch_seconds
from conntrail.operators import asof, concurrency, reach, scans
from conntrail.plans.cleaning import cleaned_log

COMMAND = "CommandControl"


def concurrent_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many connections each source held open at once, and when, to size sensors and spot floods."""
    return concurrency.peak_concurrency(cleaned_log(spark, data_dir))


def attack_command_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attack connection with its source's latest contact to a command server before it."""
    rows = cleaned_log(spark, data_dir).where(F.col("detailed_label").isNotNull()).select(
        "uid", "source_ip", "destination_ip", "dt", "detailed_label", epoch_seconds(F.col("dt")).alias("t"))
    contacts = rows.where(F.col("detailed_label") == COMMAND).groupBy("source_ip", "t").agg(F.min("destination_ip").alias("command_ip"))
    contacts = contacts.withColumn("command_t", F.col("t"))
    attacks = rows.where(F.col("detailed_label") != COMMAND).drop("destination_ip")
    found = asof.add_latest_before(attacks, contacts, "source_ip", "t", ["command_t", "command_ip"])
    return found.select(
        "uid", "source_ip", "dt", "detailed_label", F.timestamp_seconds("command_t").alias("command_at"), "command_ip",
        (F.col("t") - F.col("command_t")).alias("seconds_since"))


def infection_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which addresses an infection could have reached, and when."""
    return reach.infection_reach(cleaned_log(spark, data_dir), COMMAND)


def scanning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose failed first contacts outweigh the successful ones, with the moment that shows it."""
    return scans.detect_scanners(scans.first_contacts(cleaned_log(spark, data_dir)))
