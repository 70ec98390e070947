"""Exact Jaccard join on word shingles by parity sketches.

Every shingle flips one bit of a document's sketch, so two sketches differ in
at most as many bits as the shingle sets differ in elements. A similarity of
``threshold`` bounds that difference by the sizes of the sets. Documents are
therefore banded by size, and a band's sets are cut into one segment more than
the largest difference, each kept as the exclusive or of its hashes: linked
documents agree in at least one segment. Documents that share a segment are
compared by sketch, and what remains is verified on the shingle sets.

Equal sets are collapsed first. Within a group of documents that share a
segment only a spanning forest is verified, not every pair; where a link of it
fails, the pairs across the gap follow in a second pass, so no component is
split or merged wrongly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conntrail.llm.components import connected_components
from conntrail.llm.filters import allowed, bit_table
from conntrail.llm.shingles import WordHashes, mix, shingle_set
from conntrail.storage import keep_only_result, materialize

WORDS = 3
THRESHOLD = 0.9
BAND = 1.4  # largest over smallest set size in a band
FOLD = 32  # 64-bit words of the sketch by which documents are compared
SURE = 24
BLOCK = 4096  # larger groups are compared block against block


def _difference(size: float, threshold: float) -> int:
    """Most elements in which two linked sets of at most ``size`` elements differ."""
    return math.floor(2 * size * (1 - threshold) / (1 + threshold) + 1e-9)


def sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """A parity sketch of ``words`` 64-bit words: every shingle flips one bit."""
    out = np.zeros(words, np.uint64)
    np.bitwise_xor.at(out, (shingles >> np.uint64(6)) % np.uint64(words), np.uint64(1) << (shingles & np.uint64(63)))
    return out


def _segments(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The exclusive or of the hashes in each part of a set, and which parts are empty."""
    part = (shingles >> np.uint64(6)) % np.uint64(parts)
    words = np.zeros(parts, np.uint64)
    np.bitwise_xor.at(words, part, mix(shingles))
    return words, np.bincount(part.astype(np.int64), minlength=parts) == 0


def segment_keys(shingles: np.ndarray, threshold: float, band: float = BAND) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one.

    Empty segments say little, yet in small sets they can be all that two sets
    agree in; they are then told apart by the segments of a second, independent
    cut. In sets of SURE segments and more, agreement in empty ones alone has a
    chance below one in a billion, and they are left out.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    home = int(math.log(size) / math.log(band) + 1e-9)
    keys = []
    for level in (home, home + 1):
        low, high = band**level, band ** (level + 1)
        # The band above holds partners only for sets close to its lower end.
        if level > home and size < threshold * (low - 1):
            break
        parts = _difference(high, threshold) + 1
        if parts == 1:
            continue  # linked sets of this size are equal
        place = mix(np.arange(parts, dtype=np.uint64) + np.uint64(level << 32))
        words, empty = _segments(shingles, parts)
        keys.append(mix(place[~empty] ^ words[~empty]))
        if parts < SURE and empty.any():
            second, _ = _segments(mix(shingles ^ np.uint64(level + 1)), parts)
            keys.append(mix(mix(place[empty] + np.uint64(1))[:, None] ^ mix(place ^ second)[None, :]).ravel())
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set; sets are ordered, so equal sets agree."""
    import xxhash

    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def sketch_documents(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """key, size, node (the set's id; NULL without words), folded sketch and segment keys."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = [shingle_set(text, words, known) for text in part["text"]]
                yield pd.DataFrame({
                    "key": part["key"].array,
                    "size": [len(s) for s in sets],
                    "node": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64"),
                    "fold": [sketch(s, FOLD).tobytes() for s in sets],
                    "segments": [segment_keys(s, threshold).view(np.int64) for s in sets],
                })

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInPandas(run, f"key {kind}, size long, node long, fold binary, segments array<long>")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole groups from batches sorted by group; one that spans batches is put together."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["bucket"].iloc[-1]
        cut = int(np.searchsorted(batch["bucket"].to_numpy(), last))
        if cut or (rest and rest[0]["bucket"].iloc[0] != last):
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = []
        rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _compare(threshold: float):
    """Candidate links of groups: a spanning forest, or with labels all pairs between labels."""
    most = (1 - threshold) / (1 + threshold) + 1e-12

    def forest(sizes: np.ndarray, folds: np.ndarray) -> list[tuple[int, int]]:
        near = np.full(len(sizes), np.inf)
        parent = np.zeros(len(sizes), np.int64)
        open_ = np.ones(len(sizes), bool)
        links, at = [], 0
        for _ in range(len(sizes) - 1):
            open_[at] = False
            share = np.bitwise_count(folds ^ folds[at]).sum(1, dtype=np.int64) / (sizes + sizes[at])
            closer = share < near
            near[closer], parent[closer] = share[closer], at
            at = int(np.argmin(np.where(open_, near, np.inf)))
            if not open_[at]:
                at = int(np.argmax(open_))
            elif near[at] <= most:
                links.append((int(parent[at]), at))
        return links

    def across(sizes: np.ndarray, folds: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
        links = []
        if (labels != labels[0]).any():
            common = pd.Series(labels).mode()[0]
            for at in np.flatnonzero(labels != common):
                share = np.bitwise_count(folds ^ folds[at]).sum(1, dtype=np.int64) / (sizes + sizes[at])
                links += [(int(at), int(b)) for b in np.flatnonzero((share <= most) & (labels != labels[at]))]
        return links

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches):
            bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
            sizes = rows["size"].to_numpy(np.int64)
            folds = np.frombuffer(b"".join(rows["fold"]), np.uint64).reshape(len(rows), FOLD)
            labels = rows["label"].to_numpy() if "label" in rows else None
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            ends = np.r_[starts[1:], len(rows)]
            links = []
            if labels is None:
                pairs = starts[ends - starts == 2]
                share = np.bitwise_count(folds[pairs] ^ folds[pairs + 1]).sum(1, dtype=np.int64) / (sizes[pairs] + sizes[pairs + 1])
                links = [(int(p), int(p) + 1) for p in pairs[share <= most]]
            for a, b in zip(starts, ends, strict=True):
                if labels is not None:
                    links += [(a + x, a + y) for x, y in across(sizes[a:b], folds[a:b], labels[a:b])]
                elif b - a > 2:
                    links += [(a + x, a + y) for x, y in forest(sizes[a:b], folds[a:b])]
            found = np.array(links, np.int64).reshape(-1, 2)
            ends_ = np.sort(node[found], axis=1) if len(found) else found
            yield pd.DataFrame(np.unique(ends_, axis=0), columns=["a", "b"])

    return run


@keep_only_result
def _verified(documents: DataFrame, links: DataFrame, words: int, threshold: float) -> DataFrame:
    """The links whose shingle sets are similar enough."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    # What the bit table lets through by chance, the join drops.
    wanted = documents.sparkSession.sparkContext.broadcast(bit_table(ends, F.col("node")))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [shingle_set(text, words, known) for text in batch["text"].iloc[at : at + 1000]]
                found = [s for s in found if len(s)]
                nodes = np.array([_set_id(s) for s in found], np.int64)
                kept = np.flatnonzero(allowed(wanted.value, nodes))
                yield pd.DataFrame({"node": nodes[kept], "shingles": pd.Series([found[k].view(np.int64) for k in kept], dtype=object)})

    once = documents.select("text").mapInPandas(sets, "node long, shingles array<long>").groupBy("node").agg(F.first("shingles").alias("shingles"))
    once = materialize(once.join(ends.distinct(), "node", "left_semi"), "shingle-sets")
    a, b = (once.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    percent = round(threshold * 100)
    enough = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return links.join(a, "a").join(b, "b").select("a", "b", enough.alias("linked"))


@keep_only_result
def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                          threshold: float = THRESHOLD) -> DataFrame:
    """key, n_shingles and component_id (the smallest key reachable by links) of every row.

    Two documents are linked when the Jaccard similarity of their shingle sets
    reaches ``threshold`` (whole per cent). NULL, empty and blank texts have no
    shingles and are their own component. Repeated rows stay separate rows of
    one component; an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    facts = materialize(sketch_documents(rows, words, threshold), "sketches")
    classes = facts.filter("node IS NOT NULL").groupBy("node").agg(F.first("size").alias("size"), F.first("fold").alias("fold"))
    # A frequent set sends its segments once: copies collapse in the first step.
    segments = facts.filter(F.size("segments") > 0).groupBy("node").agg(F.first("segments").alias("segments")).select(
        "node", F.explode("segments").alias("segment"))
    same = Window.partitionBy("segment")
    shared = (
        segments.withColumn("n", F.count(F.lit(1)).over(same)).filter("n > 1")
        .withColumn("bucket", F.xxhash64("n", F.bit_xor(F.xxhash64("node")).over(same)))  # equal groups get one id
        .select("bucket", "node", "n").distinct()
    )
    # Groups beyond BLOCK are dealt into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    shared = shared.withColumn("own", own).withColumn("other", other).select(
        F.when(F.col("n") <= BLOCK, F.col("bucket")).otherwise(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"), "node")
    candidates = materialize(shared.join(classes, "node"), "candidates")

    def compared(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition("bucket").sortWithinPartitions("bucket")
        return materialize(ordered.mapInPandas(_compare(threshold), "a long, b long").distinct(), "candidate-links")

    checked = _verified(rows, compared(candidates), words, threshold)
    links = checked.filter("linked").select("a", "b")
    groups = connected_components(links)
    if not checked.filter("NOT linked").isEmpty():
        # Some links of the forests failed: compare across the gaps they leave.
        # Only groups that hold both ends of a failed link can have one.
        failed = checked.filter("NOT linked").select(F.explode(F.array("a", "b")).alias("node")).distinct()
        torn = candidates.join(failed, "node", "left_semi").select("bucket").distinct()
        labelled = (
            candidates.join(torn, "bucket", "left_semi").join(groups, "node", "left")
            .withColumn("label", F.coalesce("component", "node")).drop("component"))
        more = _verified(rows, compared(labelled), words, threshold).filter("linked").select("a", "b")
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    labels = facts.select("key", "size", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.filter("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("smallest"))
    return labels.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))


def first_of_groups(documents: DataFrame, key: str, order: str, text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The keys of one document of each group of near copies: that with the smallest ``order``.

    Documents without words are no copies of each other; rows that repeat a
    key are one document.
    """
    groups = near_duplicate_groups(documents, key, text, words=words, threshold=threshold)
    rows = documents.select(F.col(key).alias("_key"), F.col(order).alias("_order")).distinct()
    first = groups.join(rows, F.col(key) == F.col("_key")).groupBy("component_id").agg(F.min(F.struct("_order", "_key")).alias("first"))
    return first.select(F.col("first._key").alias(key))
