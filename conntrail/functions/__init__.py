"""Column expressions shared by the operators; all run inside the JVM."""

from conntrail.functions.numbers import is_nan_text, read_decimal, trim_space
from conntrail.functions.text import header_name, split_fields, strip_carriage_return
from conntrail.functions.time import epoch_seconds, epoch_to_timestamp, time_bucket

__all__ = [
    "epoch_seconds",
    "epoch_to_timestamp",
    "header_name",
    "is_nan_text",
    "read_decimal",
    "split_fields",
    "strip_carriage_return",
    "time_bucket",
    "trim_space",
]
