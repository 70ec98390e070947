"""Bit tables of fixed size that keep most unwanted rows out of a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conntrail.storage import materialize

BITS = 26  # 8 MB, whatever the number of keys


def bit_table(keys: DataFrame, key: Column) -> np.ndarray:
    """A table with the bit of every 64-bit key set.

    Only its 2 ** (BITS - 6) words reach the driver. Keys that share a bit let
    some others through, so an exact join has to follow; none is lost.
    """
    bit = F.pmod(key, F.lit(1 << BITS))
    # Collected in columns; rows would take far more memory.
    words = keys.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits"))
    words = materialize(words, "key-bits").toArrow().to_pandas()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def allowed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit keys have their bit set."""
    bit = keys & ((1 << BITS) - 1)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1
