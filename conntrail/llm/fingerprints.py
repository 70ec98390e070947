"""Document fingerprints by consistent weighted sampling.

Terms are words, weighted by how often they occur and by the square of their
length, so that long, telling words count more than articles and particles.
For every sample, each term of a text draws gamma-distributed numbers from its
own hash, and the term with the smallest draw stands for the text, together with its
quantised weight. Two texts agree in a sample with a probability equal to
the generalised Jaccard similarity (sum of minima over sum of maxima) of
their weights, so the share of agreeing samples estimates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.operators.ranking import global_position
from conntrail.storage import materialize

SAMPLES = 64
_SCALE = float(1 << 32)
_TOGETHER = 8  # samples drawn in one row


def _uniforms(term: Column, seed: Column) -> tuple[Column, Column]:
    """Two independent numbers in (0, 1) from the term's hash."""
    bits = F.xxhash64(term, seed)
    part = lambda x: (x.bitwiseAND(F.lit((1 << 31) - 1)) + 0.5) / float(1 << 31)
    return part(bits), part(F.shiftright(bits, 32))


def _sample(term: Column, log_weight: Column, number: Column) -> Column:
    """The term's draw for one sample in the high bits and 16 bits of its sample below, so that the minimum keeps both."""
    (u1, u2), (u3, u4), (shift, _) = (_uniforms(term, 3 * number + seed) for seed in (1, 2, 3))
    r, c = -F.log(u1 * u2), -F.log(u3 * u4)
    step = F.floor(log_weight / r + shift)
    draw = F.log(c) - r * (step - shift + 1)
    mark = F.xxhash64(term, step).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft((draw * _SCALE).cast("long"), 16) + mark


def fingerprint(texts: DataFrame, keys: Sequence[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``marks``, the array of all samples.

    Texts with the same keys are fingerprinted together. Of several keys, the
    first names a bounded block of texts. NULL, empty and blank
    texts have no words and yield no row.
    """
    words = texts.select(*keys, F.explode(F.split(text, r"[\x20\x09-\x0D]+")).alias("word")).filter("word != ''")
    size = F.char_length("word").cast("double")
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.sum(size * size).alias("weight"))
    # A few samples to a row keep the generated code short enough to be compiled.
    deal = F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(_TOGETHER))).alias("number")
    least = [f"least{i}" for i in range(min(_TOGETHER, samples))]
    draws = [_sample(F.col("term"), F.col("log_weight"), F.col("number") + i).alias(name) for i, name in enumerate(least)]
    if len(keys) > 1:
        # Texts that share the first key mostly share terms and weights, too. A
        # term's draws are made once for all of them, without a further shuffle.
        texts_of = F.collect_list(F.struct(*keys[1:])).alias("texts")
        terms = terms.groupBy(keys[0], "term", "weight").agg(texts_of)
    else:
        terms = terms.withColumn("texts", F.array(F.struct(F.lit(0).alias("only"))))
    terms = terms.select(keys[0], "texts", "term", F.log("weight").alias("log_weight"), deal)
    drawn = terms.select(keys[0], "texts", "number", *draws).select(keys[0], "number", *least, F.explode("texts").alias("of"))
    drawn = drawn.select(keys[0], *(F.col(f"of.{k}").alias(k) for k in keys[1:]), "number", *least)
    parts = drawn.groupBy(*keys, "number").agg(*(F.min(name).alias(name) for name in least))
    marks = F.array(*((F.pmod(name, F.lit(65536)) + (F.col("number") + i) * 65536).cast("int") for i, name in enumerate(least)))
    whole = F.array_sort(F.collect_list(F.struct("number", marks.alias("marks"))))
    return parts.groupBy(*keys).agg(F.slice(F.flatten(F.transform(whole, lambda p: p["marks"])), 1, samples).alias("marks"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two arrays of marks; 1 if both are empty."""
    drawn = F.greatest(F.size(a), F.size(b))
    return F.when(drawn == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / drawn)


def as_text(marks: Column) -> Column:
    """Marks as a hexadecimal string, six digits for each sample."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 6, "0")), "")


def _edited(text: Column, following: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def compare_edited(documents: DataFrame, key: str = "doc_id", text: str = "text", block_bits: int = 10) -> DataFrame:
    """Marks of every text, of its edited version and of the next text by descending key.

    The edited version has its second half replaced by the start of the next
    text; the first text follows the last. Returns key, n_chars, edited_sha256,
    own, changed and following, one row per input row. NULL texts count as
    empty and have no marks; NULL keys come last; rows that repeat a key follow
    each other by text. An empty table gives an empty result.
    """
    # Neighbouring keys share a block, so one shuffle of the texts brings all but
    # each block's last to the text that follows. Both uses of ``rows`` need the
    # same columns and no NULL filters, so that they read that one shuffle.
    block = F.coalesce(F.shiftright(F.col(key).cast("long"), block_bits), F.lit(-(1 << 62)))
    down = Window.partitionBy("block").orderBy(F.desc("key"), "text")
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), block.alias("block"))
    rows = rows.withColumn("spot", F.row_number().over(down)).withColumn("next_text", F.lead("text").over(down))
    edited = _edited(F.col("text"), F.col("next_text"))
    versions = rows.select("block", "spot", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), edited.alias("text")))).alias("v"))
    marks = fingerprint(versions.select("block", "spot", "v.edited", "v.text"), ["block", "spot", "edited"])
    marks = marks.groupBy("block", "spot").agg(
        F.first(F.when(~F.col("edited"), F.col("marks")), ignorenulls=True).alias("own"),
        F.first(F.when(F.col("edited"), F.col("marks")), ignorenulls=True).alias("changed"))
    last = F.col("next_text").isNull()
    facts = rows.select(
        "block", "spot", "key", F.char_length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        last.alias("last"), F.when(last | (F.col("spot") == 1), F.col("text")).alias("border_text"))
    none = F.array().cast("array<int>")
    found = facts.join(marks, ["block", "spot"], "left").withColumns({c: F.coalesce(c, none) for c in ("own", "changed")})
    found = materialize(found, "fingerprints")

    # The last text of a block is followed by the first of the next block.
    firsts = materialize(global_position(found.filter("spot = 1").select("block", "border_text", "own"), [F.desc("block")]), "block-starts")
    before = F.pmod(F.col("position") - 2, F.lit(max(firsts.count(), 1))) + 1
    follows = firsts.select(before.cast("int").alias("position"), F.col("border_text").alias("next_text"), F.col("own").alias("next_own"))
    ends = found.filter("last").select("block", "border_text").join(firsts.select("block", "position"), "block").join(follows, "position")
    ends = materialize(ends.select("block", _edited(F.col("border_text"), F.col("next_text")).alias("text"), "next_own"), "block-ends")
    end_marks = fingerprint(ends, ["block"]).withColumnRenamed("marks", "end_marks")
    ends = ends.select("block", F.lit(True).alias("last"), F.sha2("text", 256).alias("end_sha256"), "next_own").join(end_marks, "block", "left")

    inside = F.lead("own").over(Window.partitionBy("block").orderBy("spot"))
    return found.withColumn("inside", inside).join(ends, ["block", "last"], "left").select(
        F.col("key").alias(key), "n_chars", F.coalesce("edited_sha256", "end_sha256").alias("edited_sha256"), "own",
        F.when(F.col("last"), F.coalesce("end_marks", none)).otherwise(F.col("changed")).alias("changed"),
        F.coalesce("inside", "next_own").alias("following"))
