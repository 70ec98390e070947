"""Isolation forest: scores rows by how few random cuts set them apart, without labels.

Each tree needs a few hundred random rows only, so the forest is grown from one
small sample of fixed size however large the table is. Every row is then scored
where it lies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, TREE_ROWS, MOST_SPLITS = 100, 256, 8
BLOCK = 2_048  # rows scored at a time; keeps the work arrays in the processor's cache


def finite_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each column as double, infinite values taking the column's nearest finite one.

    NULL and NaN count as 0, as does everything in a column without finite values.
    """
    value = {c: F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in columns}
    finite = {c: F.when(F.abs(v) < math.inf, v) for c, v in value.items()}
    ends = df.agg(*(f(v) for v in finite.values() for f in (F.min, F.max))).first()
    return df.withColumns({
        c: F.greatest(F.lit(ends[2 * i] or 0.0), F.least(F.lit(ends[2 * i + 1] or 0.0), v)) for i, (c, v) in enumerate(value.items())})


def mean_depth(rows: np.ndarray) -> np.ndarray:
    """The splits that set one of ``rows`` random rows apart, on average: 2 H(n - 1) - 2 (n - 1) / n."""
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, max(int(np.max(rows)), 2)))])
    return np.where(rows > 1, 2 * harmonic[np.maximum(rows, 1) - 1] - 2 * (rows - 1) / np.maximum(rows, 1), 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Nodes of all trees in flat arrays. A row goes to ``below[node]`` or to the node after it; leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    depth: np.ndarray
    tree_rows: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 of a matrix of rows; the higher, the more unusual."""
        return self.scorer()(rows)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """``score`` as a function of its own, which runs where this package is not installed."""
        usual = max(float(mean_depth(np.array([self.tree_rows]))[0]), 1e-9)
        roots, feature, cut, below, depth = self.roots, self.feature, self.cut, self.below, self.depth

        def score(rows: np.ndarray) -> np.ndarray:
            out = np.empty(len(rows))
            for start in range(0, len(rows), BLOCK):
                block = rows[start:start + BLOCK]
                line = np.arange(len(block))
                total = np.zeros(len(block))
                for root in roots:
                    node = np.full(len(block), root)
                    for _ in range(MOST_SPLITS):
                        node = below[node] + (block[line, feature[node]] > cut[node])
                    total += depth[node]
                out[start:start + BLOCK] = 2 ** (-total / len(roots) / usual)
            return out

        return score


def grow_forest(sample: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> IsolationForest:
    """A forest whose trees each see ``tree_rows`` random rows of ``sample``, or all if it has fewer."""
    draw = np.random.default_rng(seed)
    size = min(tree_rows, len(sample))
    roots, feature, cut, below, depth = [], [], [], [], []

    def add() -> int:
        node = len(feature)
        feature.append(0)
        cut.append(math.inf)  # a leaf: no value is above it
        below.append(node)
        depth.append(0.0)
        return node

    for _ in range(trees):
        roots.append(add())
        open_nodes = [(roots[-1], sample[draw.choice(len(sample), size, replace=False)], 0)]
        while open_nodes:
            node, rows, splits = open_nodes.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varying = np.flatnonzero(low < high)
            if splits == MOST_SPLITS or not len(varying):
                depth[node] = splits + float(mean_depth(np.array([len(rows)]))[0])
                continue
            f = int(draw.choice(varying))
            share = draw.random()
            point = low[f] * (1 - share) + high[f] * share  # cannot overflow, unlike the width of the range
            feature[node], cut[node] = f, point if point < high[f] else low[f]
            below[node] = add()
            above = rows[:, f] > cut[node]
            open_nodes += [(below[node], rows[~above], splits + 1), (add(), rows[above], splits + 1)]
    return IsolationForest(*(np.array(a) for a in (roots, feature, cut, below, depth)), tree_rows=size)


def fit_isolation_forest(df: DataFrame, columns: Sequence[str], trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> IsolationForest:
    """Grow a forest from about ``trees * tree_rows`` random rows of ``df``, or all if it has fewer."""
    wanted, total = trees * tree_rows, df.count()
    picked = df.select(*columns)
    if total > wanted:
        picked = picked.sample(fraction=wanted / total, seed=seed)
    sample = np.array([tuple(r) for r in picked.collect()], dtype=float).reshape(-1, len(columns))
    return grow_forest(sample if len(sample) else np.zeros((1, len(columns))), trees, tree_rows, seed)


def anomaly_score(forest: IsolationForest, columns: Sequence[str]) -> Column:
    """The forest's score of each row."""
    score_rows = forest.scorer()

    @F.pandas_udf("double")
    def score(*features: pd.Series) -> pd.Series:
        return pd.Series(score_rows(np.column_stack([f.to_numpy(dtype=float) for f in features])))

    return score(*columns)
