"""Readers and writers: Parquet tables, delimited log files and log lines."""

from conntrail.sources.delimited import read_delimited
from conntrail.sources.tables import read_raw_log, read_table

__all__ = ["read_delimited", "read_raw_log", "read_table"]
