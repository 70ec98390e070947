"""Named tables in a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, names and order kept."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_raw_log(spark: SparkSession, data_dir: str, name: str = "conn_log") -> DataFrame:
    """A raw connection log with every column read as text."""
    return as_text(read_table(spark, data_dir, name))
