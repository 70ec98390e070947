"""Approximate nearest neighbours by navigable small-world graphs.

Distinct vectors are dealt into shards. Each shard gets a hierarchical graph,
stored as flat arrays of neighbours; every query searches every shard, and
the best results are merged. Equal vectors are one node that keeps their
smallest ids, so frequent vectors neither crowd the graph nor hide others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conntrail.storage import keep_only_result, materialize

SHARD = 8192  # vectors in a graph
LINKS = 16  # neighbours a new node starts with; its row has room for two to three times as many
BREADTH = 80  # candidates kept while a graph is built
SEARCH = 128  # candidates kept while it is searched
QUERIES = 4096  # queries searched in one task


class Graph:
    """A graph over unit vectors: ``links[layer][node]`` is a row of neighbours, -1 where free."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray, links: list[np.ndarray]) -> None:
        self.vectors, self.layers, self.links = vectors, layers, links

    def _search(self, query: np.ndarray, entries: list[tuple[float, int]], breadth: int, layer: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes found on one layer, nearest first."""
        links, vectors = self.links[layer], self.vectors
        seen = np.zeros(len(vectors), bool)
        seen[[node for _, node in entries]] = True
        ahead = [(-near, node) for near, node in entries]
        best = list(entries)
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            near, node = heapq.heappop(ahead)
            if -near < best[0][0] and len(best) >= breadth:
                break
            row = links[node]
            row = row[row >= 0]
            row = row[~seen[row]]
            if not len(row):
                continue
            seen[row] = True
            for value, other in zip((vectors[row] @ query).tolist(), row.tolist(), strict=True):
                if len(best) < breadth:
                    heapq.heappush(best, (value, other))
                elif value > best[0][0]:
                    heapq.heapreplace(best, (value, other))
                else:
                    continue
                heapq.heappush(ahead, (-value, other))
        return sorted(best, reverse=True)

    def _choose(self, found: list[int], near: np.ndarray, most: int) -> list[int]:
        """Neighbours in different directions: each is nearer to the node than to those already taken."""
        among = self.vectors[found] @ self.vectors[found].T
        taken: list[int] = []
        open_ = np.ones(len(found), bool)
        while len(taken) < most and open_.any():
            k = int(open_.argmax())
            taken.append(k)
            open_ &= among[k] < near
            open_[k] = False
        rest = sorted(set(range(len(found))) - set(taken))
        return [found[k] for k in taken + rest[: most - len(taken)]]

    def _link(self, node: int, other: int, layer: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = other
            return
        found = np.append(row, other)
        near = self.vectors[found] @ self.vectors[node]
        order = np.argsort(-near, kind="stable")
        # Rows are thinned to half when full, which spares most insertions the work.
        kept = self._choose(found[order].tolist(), near[order], len(row) // 2)
        row[:] = -1
        row[: len(kept)] = kept

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> Graph:
        count = len(vectors)
        draw = np.random.default_rng(seed).random(count)
        layers = np.minimum(-np.log(1 - draw) / math.log(LINKS), 8).astype(np.int8)
        layers[0] = layers.max()  # the first node is the entry to every layer
        links = [np.full((count, LINKS * (2 + (layer == 0))), -1, np.int32) for layer in range(int(layers[0]) + 1)]
        graph = cls(vectors, layers, links)
        for node in range(1, count):
            query = vectors[node]
            entries = [(float(vectors[0] @ query), 0)]
            for layer in range(int(layers[0]), -1, -1):
                inserted = layer <= layers[node]
                entries = graph._search(query, entries, BREADTH if inserted else 1, layer)
                if inserted:
                    near = np.array([value for value, _ in entries], np.float32)
                    for other in graph._choose([other for _, other in entries], near, LINKS):
                        graph._link(node, other, layer)
                        graph._link(other, node, layer)
        return graph

    def nearest(self, query: np.ndarray, breadth: int = SEARCH) -> list[int]:
        """Nodes near a unit vector, nearest first."""
        entries = [(float(self.vectors[0] @ query), 0)]
        for layer in range(len(self.links) - 1, -1, -1):
            entries = self._search(query, entries, breadth if layer == 0 else 1, layer)
        return [node for _, node in entries]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """id and vector (double precision) of rows whose vector has a finite, nonzero length."""
    values = F.col(vector).cast("array<double>")
    length = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    return vectors.select(F.col(key).alias("id"), values.alias("vector")).filter(
        F.col("id").isNotNull() & length.isNotNull() & ~F.isnan(length) & (length > 0) & (length < float("inf")))


def build_index(vectors: DataFrame, members: int) -> DataFrame:
    """One row per shard: its vectors, ids and graph as flat arrays.

    ``vectors`` has id and vector. Equal vectors share a node with their
    ``members`` smallest ids.
    """
    same = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= members)
    nodes = materialize(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = max(-(-nodes.count() // SHARD), 1)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        exact = _matrix(rows["vector"])
        unit = (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)
        graph = Graph.build(unit)
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]], "width": [exact.shape[1]], "vectors": [exact.tobytes()],
            "ids": [np.concatenate([np.pad(i, (0, members - len(i)), constant_values=-1) for i in rows["ids"]])],
            "sizes": [[len(i) for i in rows["ids"]]],
            "layers": [graph.layers.tobytes()], "links": [[layer.tobytes() for layer in graph.links]]})

    order = F.xxhash64("vector")
    dealt = nodes.withColumn("order", order).withColumn("shard", F.struct(F.size("vector").alias("width"), F.pmod("order", F.lit(shards)).alias("part")))
    dealt = dealt.withColumn("shard", F.concat_ws("-", "shard.width", "shard.part"))
    return dealt.groupBy("shard").applyInPandas(
        build, "shard string, width int, vectors binary, ids array<long>, sizes array<int>, layers binary, links array<binary>")


@keep_only_result
def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 5) -> DataFrame:
    """query_id, rank, ``key`` and score (cosine) of the ``count`` nearest rows found per query.

    A query's own id is no candidate; ties go to the smaller id. Rows without
    id and vectors that are NULL, zero or hold NULL or non-finite components
    take no part. Vectors are compared with those of their own width.
    """
    members = count + 1  # the query itself may be among them
    index = materialize(build_index(usable(vectors, key, vector).distinct(), members), "vector-index")
    wanted = materialize(usable(queries, key, vector).distinct(), "queries")
    blocks = max(-(-wanted.count() // QUERIES), 1)
    asked = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("width", F.size("vector"))
    asked = asked.join(index.select("shard", "width"), "width").select(
        F.col("shard").alias("to"), F.col("block").alias("batch"), "id", "vector")
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(asked):
            row = shard.iloc[0]
            exact = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])
            norms = np.linalg.norm(exact, axis=1)
            links = [np.frombuffer(part, np.int32).reshape(len(exact), -1) for part in row["links"]]
            graph = Graph((exact / norms[:, None]).astype(np.float32), np.frombuffer(row["layers"], np.int8), links)
            ids = np.asarray(row["ids"]).reshape(len(exact), members)
            for query, value in zip(asked["id"].tolist(), _matrix(asked["vector"]), strict=True):
                length = np.linalg.norm(value)
                nodes = graph.nearest((value / length).astype(np.float32))
                scores = np.array([float(exact[n] @ value) for n in nodes]) / (norms[nodes] * length)
                found = sorted((-score, int(i)) for n, score in zip(nodes, scores.tolist(), strict=True)
                               for i in ids[n, : row["sizes"][n]] if i != query)
                out += [(query, i, -score) for score, i in found[:count]]
        return pd.DataFrame(out, columns=["query_id", "found", "score"])

    results = shards.groupBy("shard", "block").cogroup(asked.groupBy("to", "batch")).applyInPandas(
        search, "query_id long, found long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select(
        "query_id", "rank", F.col("found").alias(key), "score")
