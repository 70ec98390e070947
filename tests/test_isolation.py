"""Isolation forest: agrees with a far larger forest, finds outliers, keeps to the definition on odd input."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conntrail.models import isolation
from conntrail.operators import rolling
from conntrail.plans import models
from conntrail.plans.features import feature_rows
from conntrail.schema import MEASURE_COLUMNS

COLUMNS = [*MEASURE_COLUMNS, *(f.name for f in rolling.SOURCE_ACTIVITY)]


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_scores_of_a_capture(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = isolation.finite_features(feature_rows(spark, data_dir, rolling.SOURCE_ACTIVITY).select("uid", *COLUMNS), COLUMNS)
    features = rows.toPandas()
    scores = models.anomaly_scores(spark, data_dir).toPandas()
    assert sorted(scores["uid"]) == sorted(features["uid"])
    matrix = features[COLUMNS].to_numpy(dtype=float)
    assert np.isfinite(matrix).all()
    large = isolation.grow_forest(matrix, trees=1_500, seed=7).score(matrix)
    # Repeated uids can have several scores, so both sides are compared in order within a uid.
    want = features.assign(score=large).sort_values(["uid", "score"])["score"].to_numpy()
    off = np.abs(want - scores.sort_values(["uid", "anomaly_score"])["anomaly_score"].to_numpy())
    assert off.mean() < 0.02 and off.max() < 0.1


def test_mean_depth():
    assert isolation.mean_depth(np.array([1, 2, 3])) == pytest.approx([0, 1, 2 * 1.5 - 4 / 3])


def test_outlier_and_alike_rows():
    draw = np.random.default_rng(1)
    rows = np.vstack([draw.normal(size=(3_000, 3)), [[9, 9, 9], [9, 9, 9]]])
    scores = isolation.grow_forest(rows, seed=3).score(rows)
    assert scores[-1] == scores[-2] == scores.max() > 0.7


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 40, [[-1.7e308, 0.0], [1.7e308, 0.0]]])
def test_few_or_alike_rows(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    model = isolation.fit_isolation_forest(df, ["a", "b"], trees=5)
    scores = [r[0] for r in df.select(isolation.anomaly_score(model, ["a", "b"])).collect()]
    assert len(scores) == len(rows) and len(set(scores)) <= 1 and all(0 < s <= 1 for s in scores)


def test_infinite_values_take_the_nearest_finite_one(spark):
    df = spark.createDataFrame([(1.0, math.inf), (math.inf, math.inf), (-math.inf, None), (-3.0, math.nan)], "a double, b double")
    found = [tuple(r) for r in isolation.finite_features(df, ["a", "b"]).collect()]
    assert found == [(1.0, 0.0), (1.0, 0.0), (-3.0, 0.0), (-3.0, 0.0)]
