"""Removal of long lines that many documents share, such as notices and menus.

Hashes of all lines go through two Bloom filters: one remembers lines seen
once, the other those seen again. Only lines that the second filter knows take
part in the exact count that follows, so lines that occur once, usually nearly
all, are never shuffled as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.storage import materialize

BITS_PER_LINE = 8
SMALLEST, LARGEST = 20, 30  # filter sizes as powers of two; beyond the largest, more lines are confirmed in vain
SEGMENT = 20  # bits of one segment of the filters, as a power of two
SALTS = 16  # parts of the documents that share one line


def _key(line: bytes, min_chars: int) -> bytes | None:
    """What two lines must share to be the same, or None for a short line."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "surrogatepass")) < min_chars):
        return None
    return key


def _digests(text: str | None, min_chars: int) -> set[bytes]:
    """128-bit digests of the long lines of a text."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    return {xxhash.xxh3_128_digest(key) for key in (_key(line, min_chars) for line in lines) if key is not None}


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segment and two bits in it for every hash, all from different bits of the hash."""
    inside = np.uint64((1 << SEGMENT) - 1)
    segment = (hashes >> np.uint64(64 - (bits - SEGMENT))) if bits > SEGMENT else np.zeros(len(hashes), np.uint64)
    return segment.astype(np.int64), (hashes & inside).astype(np.int64), ((hashes >> np.uint64(SEGMENT)) & inside).astype(np.int64)


def _seen_again(documents: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The filter of lines seen more than once, one row of bytes per segment.

    Segments are built apart from each other from streamed hashes; a task
    sends a hash at most twice per batch, however often its line occurs.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(d[:8] for text in batch.column(0) for d in _digests(text.as_py(), min_chars))
            hashes, times = np.unique(np.frombuffer(found, np.uint64), return_counts=True)
            hashes = np.concatenate([hashes, hashes[times > 1]])
            segment = _positions(hashes, bits)[0]
            order = np.argsort(segment, kind="stable")
            names, starts = np.unique(segment[order], return_index=True)
            parts = np.split(hashes[order], starts[1:]) if len(names) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["segment", "hashes"])

    def build(segment: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(1 << SEGMENT, bool), np.zeros(1 << SEGMENT, bool)
        for batch in batches:
            hashes, times = np.unique(np.frombuffer(b"".join(batch["hashes"]), np.uint64), return_counts=True)
            _, a, b = _positions(hashes, bits)
            repeated = (times > 1) | (once[a] & once[b])
            again[a[repeated]] = again[b[repeated]] = True
            once[a] = once[b] = True
        yield pd.DataFrame({"segment": [segment[0]], "again": [np.packbits(again).tobytes()]})

    table = np.zeros((1 << (bits - SEGMENT), 1 << (SEGMENT - 3)), np.uint8)
    built = documents.select("text").mapInArrow(send, "segment long, hashes binary").groupBy("segment").applyInPandas(build, "segment long, again binary")
    for row in built.toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["again"], np.uint8)
    return table


def _suspects(documents: DataFrame, bits: int, min_chars: int) -> DataFrame:
    """Document and digest of every line that the filter of repeats knows, once per row."""
    again = documents.sparkSession.sparkContext.broadcast(_seen_again(documents, bits, min_chars))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = again.value
        known = lambda segment, bit: (table[segment, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
        for batch in batches:
            digests = [_digests(text.as_py(), min_chars) for text in batch.column(1)]
            rows = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
            flat = [d for found in digests for d in found]
            segment, a, b = _positions(np.frombuffer(b"".join(d[:8] for d in flat), np.uint64), bits)
            hits = np.flatnonzero(known(segment, a) & known(segment, b))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[hits])), pa.array([flat[i] for i in hits], pa.binary())], ["key", "line"])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "text").mapInArrow(find, f"key {kind}, line binary")


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 5,
                        min_chars: int = 40) -> DataFrame:
    """Texts without the long lines that at least ``min_docs`` documents hold.

    Lines count as the same if they agree without white space at both ends and
    with A-Z as a-z. The document with the largest key keeps such a line, as
    often as it has it. Returns the key, the remaining text, n_lines (before)
    and n_dropped. NULL and empty texts are one empty line. Rows that repeat a
    key count as one document; a NULL key is one, too, and the smallest. Other columns
    are left out; an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    lines = rows.agg(F.sum(F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(max(1, lines * BITS_PER_LINE))), SMALLEST, LARGEST))
    suspects = materialize(_suspects(rows, bits, min_chars), "suspected-lines")
    # Two steps of counting, so that a line of very many documents is no hot key.
    confirmed = (
        suspects.groupBy("line", "key").agg(F.lit(1).alias("one")).groupBy("line")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("key").alias("owner")).filter(F.col("docs") >= min_docs)
        .select("line", "owner", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    dropped = (
        suspects.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int")).join(confirmed, ["line", "salt"])
        .filter(~F.col("key").eqNullSafe(F.col("owner"))).groupBy(F.col("key").alias("_holder")).agg(F.collect_set("line").alias("_lines")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        out = []
        for value, unwanted in zip(texts, lists, strict=True):
            value = value or ""
            if unwanted is None:
                out.append((value, value.count("\n") + 1, 0))
                continue
            unwanted = {bytes(u) for u in unwanted}
            parts = value.encode("utf-8", "surrogatepass").split(b"\n")
            kept = [p for p in parts if (k := _key(p, min_chars)) is None or xxhash.xxh3_128_digest(k) not in unwanted]
            out.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(parts), len(parts) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = rows.join(dropped, F.col("key").eqNullSafe(F.col("_holder")), "left")
    return joined.select(F.col("key").alias(key), cut("text", "_lines").alias("_cut")).select(
        key, F.col("_cut.text").alias(text), "_cut.n_lines", "_cut.n_dropped")
