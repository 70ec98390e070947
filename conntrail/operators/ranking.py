"""Global row positions without moving all rows into one task.

A total order is a range-partitioned sort. Each row's position is its index
inside its sorted partition plus the number of rows in the partitions before
it; the per-partition sizes form a table with one row per partition, so only
that small table is gathered. The sorted rows are stored once before the
offsets are taken so that both reads see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.storage import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Append ``name``: 1 for the first row in ``order``, then 2, 3, ... without gaps."""
    ordered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    stored = materialize(ordered, "ordered")
    stored = stored.withColumns({
        "__part": F.shiftright(F.col("__mid"), _ROW_BITS),
        "__index": F.col("__mid").bitwiseAND((1 << _ROW_BITS) - 1),
    })
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    # One row per partition of the sorted table: bounded by the partition
    # count, not by the data.
    return (
        stored.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__index") + 1).cast("int"))
        .drop("__part", "__index", "__offset", "__mid")
    )
