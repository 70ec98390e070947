"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where its top
bits are zero. Ends thus depend on the last 32 bytes alone: a passage is cut
alike wherever it stands, and an insertion moves only the cuts beside it.
Chunks are matched by digest. The first occurrence stays; later ones go if
they form a run of enough words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conntrail.llm.filters import allowed, bit_table
from conntrail.storage import materialize

WINDOW = 32
CUT_BITS = 4  # one position in 16 may end a chunk; chunks then hold 25 bytes or so
LEAST = 8  # no chunk ends within so many bytes after another candidate
MOST = 1024
WORDS = 24  # of 51 repeated English words, whole chunks hold 40 as a rule, and fewer than 24 in one case of 150
COMMON = 100_000  # a digest with more than one in so many of all chunks is joined in place
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(text: bytes) -> np.ndarray:
    """Ends of the chunks of a text."""
    if not text:
        return np.empty(0, np.int64)
    hashes = GEAR[np.frombuffer(text, np.uint8)]
    width = 1
    while width < WINDOW:  # sums over 2, 4, ... 32 bytes
        older = hashes[:-width] << np.uint32(width)
        hashes = hashes.copy()
        hashes[width:] += older
        width *= 2
    found = np.flatnonzero(hashes >> np.uint32(32 - CUT_BITS) == 0)
    found = found[np.diff(found, prepend=-LEAST - 1) > LEAST] + 1
    ends = np.append(found[found < len(text)], len(text))
    starts = np.append(0, ends[:-1])
    long = ends - starts > MOST
    if long.any():
        extra = [np.arange(a + MOST, b, MOST) for a, b in zip(starts[long], ends[long], strict=True)]
        ends = np.sort(np.concatenate([ends, *extra]))
    return ends


def _digests(text: bytes, ends: np.ndarray) -> np.ndarray:
    starts = np.append(0, ends[:-1])
    return np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64).view(np.int64)


def _chunks(rows: DataFrame, wanted: object = None) -> DataFrame:
    """row, digest, start and end of chunks; with a broadcast bit table only those it allows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for row, text in zip(batch["row"].iloc[at : at + 500], batch["text"].iloc[at : at + 500], strict=True):
                    data = text.encode("utf-8", "surrogatepass")
                    ends = chunk_ends(data)
                    digest = _digests(data, ends)
                    starts = np.append(0, ends[:-1])[: len(ends)]
                    keep = slice(None) if wanted is None else allowed(wanted.value, digest)
                    out.append((np.full(len(digest[keep]), row), digest[keep], starts[keep], ends[keep]))
                yield pd.DataFrame(dict(zip(("row", "digest", "start", "end"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return rows.select("row", "text").mapInPandas(run, "row long, digest long, start int, end int")


def cut_passages(text: str, starts: np.ndarray, ends: np.ndarray, words: int = WORDS) -> tuple[str, list[tuple[int, int]]]:
    """The text without runs of the given chunks that hold ``words`` words, and the runs as byte spans.

    Runs shrink to whole words, so no word is torn.
    """
    data = text.encode("utf-8", "surrogatepass")
    order = np.argsort(starts)
    starts, ends = np.asarray(starts)[order], np.asarray(ends)[order]
    first = np.flatnonzero(np.append(True, starts[1:] != ends[:-1]))
    kept, spans, at = [], [], 0
    for a, b in zip(starts[first].tolist(), ends[np.append(first[1:] - 1, len(ends) - 1)].tolist(), strict=True):
        inner = data[a:b]
        if a and not data[a - 1 : a].isspace():
            a += len(inner) - len(inner.split(None, 1)[-1]) if len(inner.split(None, 1)) > 1 else len(inner)
        if b < len(data) and not data[b : b + 1].isspace():
            b = a + len(data[a:b].rsplit(None, 1)[0]) if len(data[a:b].split()) > 1 else a
        if len(data[a:b].split()) >= words:
            kept.append(data[at:a])
            spans.append((a, b))
            at = b
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass"), spans


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """All columns of every row, ``text`` without repeated passages, and _removed (the number of bytes cut).

    The occurrence in the smallest key stays (NULL first). A later copy of a
    whole document ends up empty. Rows that repeat both key and text count as
    one and keep the same text; NULL and empty texts stay as they are, and an
    empty table gives an empty one.
    """
    rows = documents.withColumn("__row", F.xxhash64(F.lit(1), key, text))
    plain = rows.select(F.col("__row").alias("row"), F.col(text).alias("text")).filter("text != ''")
    spark = documents.sparkSession
    often = _chunks(plain).groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    wanted = spark.sparkContext.broadcast(bit_table(often, F.col("digest")))
    names = rows.select("__row", F.col(key).alias("__key")).distinct()
    chunks = materialize(_chunks(plain, wanted).distinct().join(names, F.col("row") == F.col("__row")).drop("__row"), "repeated-chunks")
    place = F.struct("__key", "row", "start")
    owners = materialize(chunks.groupBy("digest").agg(F.min(place).alias("owner"), F.count(F.lit(1)).alias("n")), "passage-owners")
    # Fewer than COMMON digests can be common, so they fit a broadcast, and no task gets all chunks of one.
    common = F.col("n") * COMMON > chunks.count()
    usual = F.broadcast(owners.filter(common).drop("n"))
    rest = chunks.join(usual, "digest", "left_anti").join(owners.filter(~common).drop("n"), "digest")
    later = chunks.join(usual, "digest").unionByName(rest).filter(~place.eqNullSafe(F.col("owner")))
    spans = later.groupBy(F.col("row").alias("__cut")).agg(F.collect_list("start").alias("__starts"), F.collect_list("end").alias("__ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, removed = [], []
            for value, starts, ends in zip(batch[text], batch.pop("__starts"), batch.pop("__ends"), strict=True):
                left, found = (value, []) if starts is None else cut_passages(value, starts, ends, words)
                texts.append(left)
                removed.append(sum(b - a for a, b in found))
            yield batch.assign(**{text: pd.Series(texts, index=batch.index, dtype=object), "_removed": removed})

    joined = rows.join(spans, F.col("__row") == F.col("__cut"), "left").drop("__row", "__cut")
    return joined.mapInPandas(cut, StructType([*documents.schema.fields]).add("_removed", "long"))
