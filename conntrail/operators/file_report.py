"""A first look at log files: static columns, traffic in time order, frequent values first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.operators.cleaning import clean_connections, select_columns
from conntrail.operators.ranking import global_position
from conntrail.storage import materialize

VALUE_SECTIONS = ("proto", "service", "conn_state", "history", "label")


def file_report(records: DataFrame, keys: Sequence[str] = (), headers: DataFrame | None = None) -> DataFrame:
    """Numbered report rows of every file: section, hour, value and counts.

    ``records`` are raw text columns after the ``keys`` that tell files apart.
    Section ``static`` names the columns, from the third on, that hold one
    single text apart from NULL, with their filled cells. They come in the
    order of the table or, where files differ, in that of ``headers``, which
    has header_names for the keys. ``hour`` has the traffic per hour and label
    in time order, the other sections each value's number of records, the most
    frequent first.
    """
    keys = list(keys)
    stored = materialize(records, "file-records")
    texts = select_columns(stored, exclude=keys)
    none = F.lit(None).cast("timestamp")
    cells = stored.unpivot(keys, texts.columns, "value", "cell")
    single = (
        cells.groupBy(*keys, "value").agg(F.count("cell").alias("counts"), F.min("cell").alias("least"), F.max("cell").alias("most"))
        .where("least = most"))
    names = F.array(*(F.lit(c) for c in texts.columns))
    single = single.withColumn("header_names", names) if headers is None else single.join(headers, keys)
    static = (
        single.withColumn("place", F.array_position("header_names", F.col("value")).cast("long")).where("place > 2")
        .select(*keys, F.lit(0).alias("part"), F.lit("static").alias("section"), "place", none.alias("hour"), "value", "counts"))
    cleaned = clean_connections(stored)
    hours = cleaned.groupBy(*keys, "hour", "label").agg(F.count(F.lit(1)).alias("counts")).select(
        *keys, F.lit(1).alias("part"), F.lit("hour").alias("section"), F.lit(0).cast("long").alias("place"), "hour", F.col("label").alias("value"), "counts")
    values = cleaned.unpivot(keys, list(VALUE_SECTIONS), "section", "value").groupBy(*keys, "section", "value").agg(F.count(F.lit(1)).alias("counts"))
    part = F.array_position(F.array(*(F.lit(s) for s in VALUE_SECTIONS)), F.col("section")) + 1
    values = values.select(*keys, part.cast("int").alias("part"), "section", (-F.col("counts")).alias("place"), none.alias("hour"), "value", "counts")

    order = [F.col(c).asc_nulls_first() for c in (*keys, "part", "place", "hour", "value")]
    rows = materialize(global_position(static.union(hours).union(values), order, "row"), "report-rows")
    # Rows of a file follow each other, so its first row gives its positions.
    starts = rows.groupBy(*keys).agg(F.min("row").alias("start"))
    joined = rows.join(starts, keys) if keys else rows.crossJoin(F.broadcast(starts))  # one row without keys
    return joined.select(*keys, (F.col("row") - F.col("start") + 1).cast("int").alias("position"), "section", "hour", "value", "counts")
