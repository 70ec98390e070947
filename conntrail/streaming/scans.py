"""Flag scanning sources while connections land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.operators.cleaning import clean_connections
from conntrail.operators.scans import detect_scanners, first_contacts, merge_contacts
from conntrail.sources.tables import as_text
from conntrail.streaming import changelog
from conntrail.streaming.sources import landing_stream, run_until_caught_up

CONTACTS = (
    T.StructType().add("source_ip", "string").add("destination_ip", "string")
    .add("first", T.StructType().add("t", "long").add("failed", "boolean")))
VERDICTS = T.StructType().add("source_ip", "string").add("detected_at", "timestamp").add("contacts", "long").add("failed", "long")


def scan_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The sources found scanning in all that has landed so far.

    Each micro-batch stores its first contacts and tests the sources in it
    again, so a late row that belongs before others may bring a verdict
    forward or take it back. A replayed batch replaces what its first attempt
    stored, so no contact counts twice.
    """
    base = output.rstrip("/")
    contacts_path, verdicts_path = f"{base}/contacts", f"{base}/verdicts"
    changelog.write_batch(spark.createDataFrame([], VERDICTS), verdicts_path, -1)

    def test(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(first_contacts(clean_connections(as_text(batch))), contacts_path, batch_id)
        stored = changelog.read_batches(spark, contacts_path, CONTACTS).where(F.col(changelog.BATCH) <= int(batch_id))
        touched = stored.where(F.col(changelog.BATCH) == int(batch_id)).select("source_ip").distinct()
        found = detect_scanners(merge_contacts(stored.join(touched, "source_ip", "left_semi")))
        # Sources without a verdict are stored, too, and so take back an earlier one.
        changelog.write_batch(touched.join(found, "source_ip", "left"), verdicts_path, batch_id)

    run_until_caught_up(landing_stream(spark, landing, schema, files_per_trigger).writeStream.foreachBatch(test), checkpoint)
    return current_scanners(spark, output)


def current_scanners(spark: SparkSession, output: str) -> DataFrame:
    """The sources whose latest verdict is that they scan."""
    verdicts = changelog.read_batches(spark, f"{output.rstrip('/')}/verdicts", VERDICTS)
    return changelog.latest_by_key(verdicts, ["source_ip"]).where(F.col("detected_at").isNotNull())
