"""Metrics, encoding, trial picks and forest invariants."""

from __future__ import annotations

import pytest
from conntrail.plans import models

SCORES = [(0.9, 1), (0.9, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.4, 1), (0.2, 0), (0.1, 0)]


def test_importance_names_match_slots(spark, sf001):
    names = [r["feature"] for r in models.feature_names(spark, sf001).orderBy("slot").collect()]
    imp = models.feature_importance(spark, sf001).orderBy("slot").collect()
    assert [r["feature"] for r in imp] == names
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in imp)


def test_tuning_marks_one_trial_each(spark, sf001):
    rows = models.tune_forest_trees(spark, sf001).collect()
    assert sorted(r["num_trees"] for r in rows) == [30, 40, 50]
    for flag in ("best_pr", "worst_pr", "best_roc", "worst_roc"):
        assert sum(r[flag] for r in rows) == 1
    best = max(rows, key=lambda r: (r["pr"], -r["trial"]))
    assert best["best_pr"]
