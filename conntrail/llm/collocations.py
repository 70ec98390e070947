"""Word pairs and triples that occur together more often than their parts suggest.

Texts become a weighted de Bruijn graph for each language: a node is a pair of
adjacent words, an edge leads from a pair to the pair that starts one word
later, so an edge is a triple. Only edges are gathered. How often a pair occurs
follows from the flow through its node: the weights of its edges plus the
pieces of text that end there. Runs of nodes with one way on and one way in are
compacted into fixed expressions, whose length is reported with each phrase.

Nodes and words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.llm.filters import allowed, bit_table
from conntrail.llm.shingles import WordHashes, mix
from conntrail.storage import keep_only_result, materialize

UPPER = bytes(range(ord("A"), ord("Z") + 1))
SEPARATORS = b".,;:!?\n\x0b\x0c\r"  # they end a piece; space and tab part words
TABLE = bytes.maketrans(UPPER + SEPARATORS + b"\t", UPPER.lower() + b"\n" * len(SEPARATORS) + b" ")
NOTHING, BREAK = (np.uint64(xxhash.xxh3_64_intdigest(word)) for word in (b"", b"\n"))
END = 0  # where the edge of a piece's last pair leads
CHUNK = 4_000_000  # bytes split into words at once
SLOTS = 64  # parts of a frequent node
SAMPLE = 5_000  # documents looked at to find frequent nodes; only the spread of work depends on it
NO_LANGUAGE = "und"


def _tokens(texts: list[str | None], known: WordHashes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and breaks of the texts with their hashes, a chunk of whole pieces at a time."""
    data = "\n".join(text or "" for text in texts).encode("utf-8", "surrogatepass").translate(TABLE)
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + CHUNK)
        end = len(data) if end < 0 else end
        words = [w for w in data[start:end].replace(b"\n", b" \n ").split(b" ") if w]
        words.append(b"\n")
        yield words, np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        start = end + 1


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str | None]]]:
    languages = np.array([value or NO_LANGUAGE for value in batch.column(0).to_pylist()], object)
    for language in dict.fromkeys(languages):
        yield language, batch.column(1).take(pa.array(np.flatnonzero(languages == language))).to_pylist()


def _nodes(words: np.ndarray, language: str) -> tuple[np.ndarray, np.ndarray]:
    """Node of every word and the next, and where both are words.

    The language has a seed of its own, as its name may also be a word.
    """
    with np.errstate(over="ignore"):
        start = mix(words + np.uint64(xxhash.xxh3_64_intdigest(language.encode(), seed=1)))
        node = mix(start[:-1] * np.uint64(3) + words[1:])
    return node, (words[:-1] != BREAK) & (words[1:] != BREAK)


def _counted(*columns: np.ndarray, weights: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the columns with their number or total weight."""
    with np.errstate(over="ignore"):
        order = np.argsort(mix(sum(c * np.uint64(2 * k + 1) for k, c in enumerate(columns))))
    columns = [c[order] for c in columns]
    # Equal rows lie together; a clash of hashes at most leaves a row in two parts.
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(order) > 1 else True
    starts = np.flatnonzero(new)
    totals = np.diff(np.append(starts, len(order))) if weights is None else np.add.reduceat(weights[order], starts) if len(starts) else starts
    return [c[starts] for c in columns], totals.astype(np.int64)


def _edges(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """node, slot, next and weight of the edges of every batch of documents.

    The edges of a frequent node are dealt over SLOTS parts by where they lead.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = []
            for language, texts in _by_language(batch):
                for _, words in _tokens(texts, known):
                    node, valid = _nodes(words, language)
                    following = np.append(np.where(valid[1:], node[1:], np.uint64(END)), np.uint64(END))
                    found.append(_counted(node[valid], following[valid]))
            if not found:
                continue
            (node, following), weight = _counted(
                *(np.concatenate([columns[k] for columns, _ in found]) for k in (0, 1)), weights=np.concatenate([w for _, w in found]))
            slot = np.where(np.isin(node, frequent), following % np.uint64(SLOTS) + np.uint64(1), np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), pa.array(slot.astype(np.int32)), pa.array(following.view(np.int64)), pa.array(weight)],
                ["node", "slot", "next", "weight"])

    return documents.mapInArrow(walk, "node long, slot int, next long, weight long")


def _frequent_nodes(documents: DataFrame) -> np.ndarray:
    """Nodes with over a 2,000th of all edges in a sample, which would crowd one task."""
    total = documents.count()
    edges = _edges(documents.sample(min(1.0, SAMPLE / max(total, 1)), seed=3), np.empty(0, np.uint64))
    flow = edges.groupBy("node").agg(F.sum("weight").alias("flow"), F.count(F.lit(1)).alias("ways"))
    found = flow.orderBy(F.desc("ways")).limit(2_000).crossJoin(F.broadcast(edges.agg(F.count(F.lit(1)).alias("all"))))
    return np.array([row["node"] for row in found.filter("ways * 2000 > all").collect()], np.int64).view(np.uint64)


def phrase_graph(documents: DataFrame, min_count: int) -> DataFrame:
    """Frequent nodes (next is NULL) and edges of the graph with their counts."""
    # Every row counts for its edge and, without a next node, for the flow of
    # its node, so that one shuffle serves both.
    sent = _edges(documents, _frequent_nodes(documents)).repartition("node", "slot")
    counted = (
        sent.select("node", "slot", "weight", F.explode(F.array("next", F.lit(None).cast("long"))).alias("next"))
        .groupBy("node", "slot", "next").agg(F.sum("weight").alias("count"))
        .filter((F.col("count") >= min_count) | F.col("next").isNull() & (F.col("slot") > 0)))
    graph = materialize(counted, "phrase-graph")
    edges = graph.filter(F.col("next") != END).select("node", "next", "count")
    nodes = graph.filter("next IS NULL")
    split = nodes.filter("slot > 0").groupBy("node").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)
    whole = nodes.filter("slot = 0").select("node", "count").union(split)
    return edges.union(whole.select("node", F.lit(None).cast("long").alias("next"), "count"))


def _named(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Word counts (node is NULL) and the two words of every frequent node."""
    table = documents.sparkSession.sparkContext.broadcast(bit_table(nodes, F.col("node")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for language, texts in _by_language(batch):
                pairs, counts, names = [], [], {}
                for tokens, words in _tokens(texts, known):
                    node, valid = _nodes(words, language)
                    valid &= allowed(table.value, node.view(np.int64))
                    pairs.append(_counted(node[valid], words[:-1][valid], words[1:][valid])[0])
                    distinct, at, times = np.unique(words, return_index=True, return_counts=True)
                    counts.append((distinct, times))
                    names.update((h, tokens[i]) for h, i in zip(distinct.tolist(), at.tolist(), strict=True) if h not in names)
                if not counts:
                    continue
                node, first, second = _counted(*(np.concatenate([p[k] for p in pairs]) for k in range(3)))[0]
                (word,), times = _counted(np.concatenate([w for w, _ in counts]), weights=np.concatenate([n for _, n in counts]))
                word, times = word[word != BREAK], times[word != BREAK]
                none = lambda size, kind: pa.nulls(size, kind)
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * (len(node) + len(word)), pa.string()),
                    pa.concat_arrays([pa.array(node.view(np.int64)), none(len(word), pa.int64())]),
                    pa.array(np.concatenate([first, word]).view(np.int64)),
                    pa.concat_arrays([pa.array(second.view(np.int64)), none(len(word), pa.int64())]),
                    pa.concat_arrays([none(len(node), pa.string()), pa.array([names[h].decode("utf-8", "replace") for h in word.tolist()], pa.string())]),
                    pa.array(np.concatenate([np.zeros(len(node), np.int64), times])),
                ], ["lang", "node", "first", "second", "word", "times"])

    return materialize(documents.mapInArrow(read, "lang string, node long, first long, second long, word string, times long"), "phrase-words")


def expression_lengths(edges: DataFrame) -> DataFrame:
    """node and words, the length of the fixed expression that a pair of words is part of.

    A fixed expression is a path on which every node has one frequent way on
    and every next node one frequent way in. Pointers double their reach each
    round, so the rounds grow with the logarithm of the longest path. Circles
    have no end and are left out, and so are nodes on no such path.
    """
    ways = edges.groupBy("node").agg(F.count(F.lit(1)).alias("out"), F.first("next").alias("next")).filter("out = 1")
    single = edges.groupBy("next").agg(F.count(F.lit(1)).alias("into")).filter("into = 1").select("next")
    links = ways.join(single, "next").select("node", "next")

    def reach(links: DataFrame, start: str, end: str) -> DataFrame:
        """How many steps every node is from the last one in a direction."""
        hops = materialize(links.select(F.col(start).alias("node"), F.col(end).alias("to"), F.lit(1).cast("long").alias("steps")), "expression-hops")
        open_before = -1
        while True:
            further = hops.select(F.col("node").alias("to"), F.col("to").alias("beyond"), F.col("steps").alias("more"))
            joined = hops.join(further, "to", "left")
            hops = materialize(joined.select(
                "node", F.coalesce("beyond", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.col("beyond").isNotNull().alias("moved")), "expression-hops")
            still = hops.filter("moved").count()
            if still in (0, open_before):  # what no longer gets fewer runs in circles
                return hops.filter("NOT moved").select("node", "steps")
            open_before, hops = still, hops.drop("moved")

    ahead, behind = reach(links, "node", "next"), reach(links, "next", "node").withColumnRenamed("steps", "back")
    steps = F.coalesce("steps", F.lit(0)) + F.coalesce("back", F.lit(0))
    return ahead.join(behind, "node", "full").select("node", (steps + 2).alias("words"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; decimals keep it exact."""
    wide = lambda value: value.cast("decimal(38,0)")
    return F.call_function("div", wide(a) * a * F.lit(1_000_000), wide(left) * right)


@keep_only_result
def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10, inside: int = 50,
                 top: int = 2_000) -> DataFrame:
    """Each language's best phrases of two and three words.

    A phrase counts with all its occurrences within pieces of text, a; it needs
    ``min_count``. Cut in two, it scores a * a by the counts of both parts, l
    and r; its weakest cut counts. A pair goes if a frequent triple around it
    makes up ``inside`` percent of its occurrences. Returns lang, rank, phrase,
    a, l, r, n (words of the language), score and expression_words (the length
    of the fixed expression around it). NULL languages count as ``und``,
    NULL texts as empty; a table without phrases gives no rows.
    """
    rows = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    graph = phrase_graph(rows, min_count)
    nodes, edges = graph.filter("next IS NULL").select("node", "count"), graph.filter("next IS NOT NULL")
    found = _named(rows, nodes)
    words = materialize(
        found.filter("node IS NULL").groupBy("lang", "first", "word").agg(F.sum("times").alias("times")), "word-counts")
    pairs = materialize(
        nodes.join(found.filter("node IS NOT NULL").select("lang", "node", "first", "second").distinct(), "node"), "frequent-pairs")

    # Triples take their parts' counts from the two nodes they join.
    before = pairs.select("lang", "node", F.col("first").alias("w1"), F.col("second").alias("w2"), F.col("count").alias("start_count"))
    after = pairs.select(F.col("node").alias("next"), F.col("second").alias("w3"), F.col("count").alias("end_count"))
    triples = edges.join(before, "node").join(after, "next").withColumnRenamed("count", "a")
    around = edges.select(F.explode(F.array("node", "next")).alias("node"), "count").groupBy("node").agg(F.max("count").alias("longer"))
    doubles = (
        before.withColumn("a", F.col("start_count")).join(around, "node", "left")
        .filter(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True))))
    none = F.lit(None).cast("long")
    both = triples.select("node", "lang", "w1", "w2", "w3", "a", "start_count", "end_count").union(
        doubles.select("node", "lang", "w1", "w2", none, "a", none, none))
    known = words.filter(F.col("times") >= min_count)
    for k in (1, 2, 3):
        both = both.join(
            known.select("lang", F.col("first").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("times").alias(f"n{k}")), ["lang", f"w{k}"], "left")

    def cut(k: int, left: Column, right: Column) -> Column:
        return F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    weakest = F.when(F.col("w3").isNull(), cut(1, F.col("n1"), F.col("n2"))).otherwise(
        F.least(cut(1, F.col("n1"), F.col("end_count")), cut(2, F.col("start_count"), F.col("n3"))))
    scored = both.select("node", "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", weakest.alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of every part first, so that no language is sorted whole in one task.
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SLOTS)))
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    lengths = expression_lengths(edges)
    return (
        best.join(F.broadcast(sizes), "lang").join(lengths, "node", "left")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score",
                F.greatest(F.coalesce("words", F.lit(0)), F.size(F.split("phrase", " "))).cast("long").alias("expression_words")))
