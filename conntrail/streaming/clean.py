"""Clean connection rows continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from conntrail.operators.cleaning import clean_connections
from conntrail.sources.tables import as_text
from conntrail.streaming.sources import landing_stream, run_until_caught_up


def clean_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append cleaned rows of every landed file to a Parquet table.

    The file sink commits each micro-batch in its own log next to the data, and
    the checkpoint records which files were read, so a restart neither loses
    nor repeats rows. Returns the table as stored.
    """
    stream = landing_stream(spark, landing, schema, files_per_trigger)
    cleaned = clean_connections(as_text(stream))
    writer = cleaned.writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(output)
