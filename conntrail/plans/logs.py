"""Jobs over ``log_lines``: raw delivered log files stored one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.operators.cleaning import clean_connections
from conntrail.operators.file_report import file_report
from conntrail.schema import DEFAULT_LAYOUT, RAW_COLUMNS
from conntrail.sources import log_lines as parse
from conntrail.sources.delimited import read_delimited, read_log_lines
from conntrail.sources.parquet import write_parquet
from conntrail.sources.tables import read_table
from conntrail.storage import materialize, table_path

LOG_LINES = "log_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def split_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its '|'-separated fields."""
    df = parse.split_lines(_lines(spark, data_dir))
    return df.select("line_id", "file_name", "line_no", "field_count", "fields")


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line classified as header, blank, comment, record or malformed."""
    df = parse.classify_lines(_lines(spark, data_dir))
    return df.select("line_id", "file_name", "line_no", "kind", "field_count", "latest_delivery")


def scan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries' records as raw text columns, re-deliveries included."""
    records = parse.records_by_header(parse.classify_lines(_lines(spark, data_dir)))
    return records.select("file_name", "arrived_at", "line_no", *RAW_COLUMNS)


def clean_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw record columns cleaned as the connection log is cleaned, keyed by
    file_name and line_no; ``keep`` names further columns to carry along."""
    cleaned = clean_connections(records.select("file_name", "line_no", *RAW_COLUMNS, *keep))
    return cleaned.select("file_name", "line_no", *DEFAULT_LAYOUT.cleaned_columns(), *keep)


def latest_records(lines: DataFrame) -> DataFrame:
    """Records of the latest delivery of each file, with their kind."""
    classified = parse.classify_lines(lines).where(F.col("latest_delivery"))
    return parse.records_by_header(classified)


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each file's latest delivery with more fields than its header."""
    records = latest_records(_lines(spark, data_dir))
    return records.where(F.col("kind") == "too_many_fields").select(
        "file_name", "line_no", "field_count", "header_count", "text"
    )


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's latest delivery by its own header.

    Records with more fields than the header go to a quarantine table with
    their file name, line number and text; the rest are cleaned and stored.
    """
    # Both tables come from the same parsed records, stored once.
    records = materialize(latest_records(_lines(spark, data_dir)), "latest-records")
    quarantine = records.where(F.col("kind") == "too_many_fields").select("file_name", "line_no", "text")
    write_parquet(quarantine, table_path(spark, "ingest_quarantine", data_dir))
    path = table_path(spark, "ingested_connections", data_dir)
    write_parquet(clean_records(records.where(F.col("kind") != "too_many_fields")), path)
    return spark.read.parquet(path)


def clean_log_directory(spark: SparkSession, directory: str, output: str) -> DataFrame:
    """Clean every pipe-delimited log file below ``directory`` into one Parquet table at ``output``.

    Each file is read by its own header; repeated records and files are kept.
    An earlier table at ``output`` is replaced. Returns the table as stored.
    """
    records = parse.records_by_header(parse.classify_lines(read_log_lines(spark, directory)))
    cleaned = clean_records(records).select(*DEFAULT_LAYOUT.cleaned_columns())
    write_parquet(cleaned, output)
    return spark.read.parquet(output)


def report_on_file(spark: SparkSession, path: str) -> DataFrame:
    """Static columns, traffic in time order and most frequent values of the delimited file at ``path``."""
    raw = read_delimited(spark, path)
    return file_report(raw.withColumnsRenamed({c: c.replace(".", "_").replace("-", "_") for c in raw.columns}))


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on a single file, for every delivery at once."""
    lines, keys = _lines(spark, data_dir), list(parse.DELIVERY)
    records = parse.records_by_header(parse.classify_lines(lines)).select(*keys, *RAW_COLUMNS)
    return file_report(records, keys, parse.deliveries(lines).select(*keys, "header_names"))
