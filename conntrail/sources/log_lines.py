"""Delivered pipe-delimited log files, stored one line per row.

A delivery is the lines of one (file_name, arrived_at). Its first line is a
header naming the fields. Headers differ between deliveries (older files lack
``detailed-label``), so each record is matched to its own delivery's header by
position rather than to one schema fixed up front.

The header of each delivery is found with a grouped ``min_by``, which runs as
a partial aggregate, so a very large file costs no more than a small one; the
one-row-per-delivery table is then joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conntrail.functions.text import header_name, split_fields, strip_carriage_return
from conntrail.schema import RAW_COLUMNS

DELIVERY = ("file_name", "arrived_at")
RECORD_KINDS = ("record", "too_few_fields", "too_many_fields")


def split_lines(lines: DataFrame) -> DataFrame:
    """Append ``text`` (one trailing CR removed), ``fields`` and ``field_count``."""
    text = strip_carriage_return(F.col("line"))
    return (
        lines.withColumn("text", text)
        .withColumn("fields", split_fields(F.col("text")))
        .withColumn("field_count", F.size("fields").cast("int"))
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: its header text, header column names, header
    field count and whether it is the latest delivery of its file name."""
    heads = lines.groupBy(*DELIVERY).agg(F.min_by("line", "line_no").alias("header_line"))
    header_text = strip_carriage_return(F.col("header_line"))
    by_file = Window.partitionBy("file_name")
    return heads.select(
        *DELIVERY,
        header_text.alias("header_text"),
        F.transform(split_fields(header_text), header_name).alias("header_names"),
        F.size(split_fields(header_text)).cast("int").alias("header_count"),
        (F.col("arrived_at") == F.max("arrived_at").over(by_file)).alias("latest_delivery"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its delivery's header and a ``kind``: header, blank,
    comment, too_many_fields, too_few_fields or record."""
    split = split_lines(lines)
    joined = split.join(deliveries(lines), list(DELIVERY))
    kind = (
        F.when(F.col("text") == F.col("header_text"), "header")
        .when(F.col("text") == "", "blank")
        .when(F.col("text").startswith("#"), "comment")
        .when(F.col("field_count") > F.col("header_count"), "too_many_fields")
        .when(F.col("field_count") < F.col("header_count"), "too_few_fields")
        .otherwise("record")
    )
    return joined.withColumn("kind", kind)


def records_by_header(classified: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Record lines as raw text columns matched to the header by position.

    Missing trailing fields and columns absent from the header are NULL,
    extra fields are ignored and empty fields are NULL; other text is kept
    exactly.
    """
    records = classified.where(F.col("kind").isin(*RECORD_KINDS))
    values = {}
    for c in columns:
        pos = F.array_position(F.col("header_names"), c)
        value = F.when((pos > 0) & (pos <= F.col("field_count")), F.element_at(F.col("fields"), pos.cast("int")))
        values[c] = F.when(value != "", value)
    return records.select("file_name", "arrived_at", "line_no", "kind", "text", "field_count", "header_count",
                          *[v.alias(c) for c, v in values.items()])
