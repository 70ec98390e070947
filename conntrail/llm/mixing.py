"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of tokens, cut into
blocks of equal length. Slot ``i`` of the mix takes the i-th van der Corput
point, finds the source whose share of the cumulative targets holds it, and
takes that source's next block. Any stretch of the mix thus holds the sources
in nearly their target shares, and the schedule needs no random state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.storage import keep_only_result, materialize

BLOCK_TOKENS = 128
EPOCHS = 3
_CELLS = 1024  # equal parts of [0, 1) by which points find their source
_BUCKETS = 4096  # parts of a source's shuffled order that are summed apart


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the five ASCII controls of white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), epochs: int = EPOCHS) -> DataFrame:
    """Share the total size among sources by weight, none above ``epochs`` times its size.

    ``sources`` has one row per source with its source_size; weights repeat in
    the order of the names (by code point, NULL last). What the limit takes
    from a source is shared anew among the others. Adds rank and target.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sources.withColumn("rank", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(epochs))
    # Sources reach their limit in the order of limit over weight. The level at
    # which the rest share what is left rises up to the last limited source and
    # falls after it, so its maximum is the common level.
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = ranked.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(every))
    return level.select("source", "source_size", "rank", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _running(rows: DataFrame, amount: Column, order: Sequence[Column]) -> DataFrame:
    """``start``: the amounts of all earlier rows of the same rank, by part and then ``order``.

    Parts are summed apart and then offset, so no source is ordered in one task.
    """
    rows = rows.withColumn("amount", amount)
    parts = rows.groupBy("rank", "part").agg(F.sum("amount").alias("in_part"))
    before = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("in_part").over(before), F.lit(0)))
    inside = Window.partitionBy("rank", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("amount").over(inside), F.lit(0))
    return (rows.withColumn("inside", start).join(parts.drop("in_part"), ["rank", "part"])
            .withColumn("start", F.col("offset") + F.col("inside")).drop("offset", "inside", "amount", "part"))


def schedule(targets: DataFrame, slots: int, block: int = BLOCK_TOKENS) -> DataFrame:
    """The mix's slots: slot, the rank of its source and the source's block taken there."""
    spark = targets.sparkSession
    bits = F.reverse(F.lpad(F.bin("slot"), 52, "0"))
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn(
        "point", F.conv(bits, 2, 10).cast("double") / float(1 << 52))
    total = F.sum("target").over(Window.partitionBy())
    upto = F.sum("target").over(Window.orderBy("rank"))
    shares = targets.filter("target > 0").withColumn("hi", upto / total).withColumn(
        "lo", F.coalesce(F.lag("hi").over(Window.orderBy("rank")), F.lit(0.0)))
    cells = shares.select("rank", "lo", F.when(F.col("hi") > 1 - 1e-12, 2.0).otherwise(F.col("hi")).alias("hi"), F.explode(
        F.sequence(F.floor(F.col("lo") * _CELLS), F.least(F.floor(F.col("hi") * _CELLS), F.lit(_CELLS - 1)))).alias("cell"))
    placed = (points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
              .filter("lo <= point AND point < hi").select("slot", "rank", F.shiftright("slot", 16).alias("part")))
    return _running(placed, F.lit(1), [F.col("slot")]).select("slot", "rank", F.col("start").alias("block"))


def mix_sources(documents: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                weights: Sequence[float] = (1, 2, 3), block: int = BLOCK_TOKENS, epochs: int = EPOCHS,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix the documents; returns (rows, pieces).

    rows: one row per document with key, size, source_size, target and the
    place of its text in its source's stream (rank, start).
    pieces: what each slot holds: slot, block, rank, start, the offset in the
    document and its length in tokens. A source smaller than its target is
    read up to ``epochs`` times, so no document is taken more often.

    NULL sizes count as 0 and take no part, NULL sources are one source,
    repeated rows are taken like others; an empty table gives empty results.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))
    rows = materialize(rows, "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs)
    targets = materialize(targets, "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shuffled = rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    draw = F.xxhash64(F.lit(seed), "key", "size")
    shuffled = shuffled.withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(_BUCKETS)))
    placed = _running(shuffled, F.col("size"), [F.col("draw"), F.col("key"), F.col("size")]).drop("draw")
    # Where each reading of a document falls in the blocks of its endless stream.
    first = F.col("start") + F.col("epoch") * F.col("source_size")
    parts = (
        placed.filter("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .select("rank", "start", "size", first.alias("first"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block))))
        .withColumn("offset", F.greatest(F.col("block") * block - F.col("first"), F.lit(0)))
        .withColumn("length", F.least((F.col("block") + 1) * block - F.col("first"), F.col("size")) - F.col("offset"))
    )
    slots = schedule(targets, -(-total // block), block)
    pieces = slots.join(parts, ["rank", "block"]).select("slot", "block", "rank", "start", "offset", "length")
    return placed, pieces


@keep_only_result
def taken_words(documents: DataFrame, **options: object) -> DataFrame:
    """How many tokens the mix takes of every document: key, size, source_size, target, taken."""
    placed, pieces = mix_sources(documents, **options)
    taken = pieces.groupBy("rank", "start").agg(F.sum("length").alias("taken")).withColumn("filled", F.lit(True))
    # Documents without words share a start with the next one and take nothing.
    return placed.withColumn("filled", F.col("size") > 0).join(taken, ["rank", "start", "filled"], "left").select(
        "key", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def whole_copies(documents: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", **options: object) -> DataFrame:
    """How often the mix takes each key if it takes only whole documents: key and times.

    Shares of documents add up within their source, and a document is taken
    whenever the sum passes a whole number. So each source keeps its share of
    the mix, and one with a target above 0 keeps at least one document.
    Documents without words are taken once. Rows that repeat a key count as one.
    """
    taken = taken_words(documents, key=key, source=source, size=size, **options)
    whole = 1_000_000  # millionths of a document, so that sums are exact
    shares = taken.groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    shares = shares.select(
        "key", "size", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("rank"), F.xxhash64("key").alias("draw"),
        F.round(F.coalesce(F.try_divide("taken", "size"), F.lit(0)) * whole).cast("long").alias("share"))
    placed = _running(shares.withColumn("part", F.pmod("draw", F.lit(_BUCKETS))), F.col("share"), [F.col("draw"), F.col("key")])
    upto = lambda total: F.ceil(total / whole)
    times = upto(F.col("start") + F.col("share")) - upto(F.col("start"))
    return placed.select("key", F.when(F.col("size") == 0, 1).otherwise(times).cast("int").alias("times"))
