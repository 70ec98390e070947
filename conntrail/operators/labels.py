"""Targets, host splits and label filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.schema import HOLDOUT_PREFIX, POSITIVE_LABEL


def binary_label(
    df: DataFrame, column: str = "label", positive: str = POSITIVE_LABEL, target: str = "good"
) -> DataFrame:
    """``target`` is 1 when ``column`` is exactly ``positive``, else 0 (NULL included)."""
    return df.withColumn(target, F.when(F.col(column) == positive, 1).otherwise(0).cast("int"))


def split_by_prefix(
    df: DataFrame, column: str = "source_ip", prefix: str = HOLDOUT_PREFIX, target: str = "split"
) -> DataFrame:
    """Host-disjoint split: 'test' when the address starts with ``prefix``,
    'train' when it does not, 'neither' when it is NULL."""
    value = F.col(column)
    return df.withColumn(
        target,
        F.when(value.isNull(), "neither").when(value.startswith(prefix), "test").otherwise("train"),
    )


def train_rows(df: DataFrame, column: str = "source_ip", prefix: str = HOLDOUT_PREFIX) -> DataFrame:
    """Rows whose address does not start with ``prefix``; a pushable filter."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).startswith(prefix))


def test_rows(df: DataFrame, column: str = "source_ip", prefix: str = HOLDOUT_PREFIX) -> DataFrame:
    """Rows whose address starts with ``prefix``; a pushable filter."""
    return df.where(F.col(column).startswith(prefix))


def filter_label(df: DataFrame, column: str = "label", value: str = POSITIVE_LABEL) -> DataFrame:
    """Rows whose label is exactly ``value``."""
    return df.where(F.col(column) == value)
