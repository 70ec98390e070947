"""Forests tested on every host in turn, on attack families and beside existing detectors."""

from __future__ import annotations

from pyspark.sql import functions as F
from conntrail.plans import models
from conntrail.plans.cleaning import cleaned_log


def test_every_host_is_tested_once(spark, sf01):
    hosts = cleaned_log(spark, sf01).where("source_ip IS NOT NULL")
    rows, sources = hosts.agg(F.count("*"), F.count_distinct("source_ip")).first()
    folds = models.cross_validate_hosts(spark, sf01).collect()
    assert sorted(f.fold for f in folds) == [1, 2, 3, 4, 5]
    assert all(f.train_rows + f.test_rows == rows for f in folds)
    assert sum(f.test_rows for f in folds) == rows and sum(f.hosts for f in folds) == sources
    assert min(f.roc for f in folds) >= 0.8


def test_families_are_named(spark, sf01):
    rows = models.train_attack_family_forest(spark, sf01).collect()
    scored = sum(r.test_rows for r in rows)
    assert scored == sum(r.predicted_rows for r in rows) > 0
    assert sum(r.hits for r in rows) >= 0.85 * scored
    assert all(r.predicted_rows == 0 for r in rows if r.train_rows == 0)
    assert all((r.recall is None) == (r.test_rows == 0) for r in rows)


def test_stored_rows_keep_what_models_read(spark, sf001):
    rows = models.stored_model_rows(spark, sf001, "holdout_log")
    assert rows.count() == spark.read.parquet(f"{sf001}/holdout_log.parquet").count()
    assert {"uid", "good", "source_ip_count_last_min"} <= set(rows.columns)
    assert not {"ts", "history", "destination_ip", "second"} & set(rows.columns)
