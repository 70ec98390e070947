"""Pipe-delimited log files with a header line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    separator: str = "|",
    strict_header: bool = True,
) -> DataFrame:
    """Read one file, a directory, a glob or a list of them as one table.

    Every column is text, named by the header; repeated rows and repeated
    files are kept. With ``strict_header`` a file whose header disagrees with
    the first file's is an error instead of being matched by position. An
    empty input is an error.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise ValueError("no input files")
    reader = (
        spark.read.option("sep", separator)
        .option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", not strict_header)
        .option("mode", "PERMISSIVE")
    )
    return reader.csv(list(paths))


def read_log_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Every line of every file below ``directory`` in the form of delivered lines.

    Each file is a delivery of its own: file_name is its path and arrived_at
    the time it was written. Within a file, line_no tells the first line, its
    header, from the others. A directory without lines is an error.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(directory)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_modification_time").alias("arrived_at"),
                F.col("_metadata.file_block_start").alias("__start"))
    )
    if lines.isEmpty():
        raise ValueError(f"no log lines in {directory}")
    # Rows of a file's first block are numbered in order; later blocks follow them.
    row = F.monotonically_increasing_id()
    return lines.withColumn("line_no", F.when(F.col("__start") == 0, row).otherwise(F.lit(2**63 - 1))).drop("__start")
