"""Per-minute connection counts per label, kept current as rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.operators.cleaning import clean_connections
from conntrail.sources.tables import as_text
from conntrail.streaming import changelog
from conntrail.streaming.sources import landing_stream, run_until_caught_up

COUNTS_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("counts", T.LongType()),
])


def traffic_per_minute_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows with a uid per (minute, label), updated as rows land.

    The running counts live in the stream's state store. There is no
    watermark: a row that arrives hours late still updates its minute, at the
    price of one state row per (minute, label) ever seen. Each micro-batch
    stores the groups it changed; the result keeps each group's latest count.
    """
    stream = landing_stream(spark, landing, schema, files_per_trigger)
    cleaned = clean_connections(as_text(stream))
    counts = cleaned.groupBy("minute", "label").agg(F.count("uid").alias("counts"))

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.select("minute", "label", "counts"), output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(store)
    run_until_caught_up(writer, checkpoint)
    return current_counts(spark, output)


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every (minute, label) group."""
    changes = changelog.read_batches(spark, output, COUNTS_SCHEMA)
    return changelog.latest_by_key(changes, ["minute", "label"])
