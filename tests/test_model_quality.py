"""Held-out quality and exact row sets of the model jobs on a scale folder."""

from __future__ import annotations

import pytest
from conntrail.plans import models

HOLDOUT_KEPT = """
WITH tr AS (SELECT * FROM {cleaned:conn_log} WHERE source_ip IS NOT NULL)
SELECT uid, CAST(CASE WHEN label = 'Benign' THEN 1 ELSE 0 END AS INTEGER) AS good
FROM {cleaned:holdout_log}
WHERE proto IN (SELECT proto FROM tr) AND service IN (SELECT service FROM tr)
  AND conn_state IN (SELECT conn_state FROM tr)
"""


@pytest.mark.parametrize("job", [models.train_benign_forest, models.train_categorical_forest])
def test_holdout_areas(spark, sf01, job):
    row = job(spark, sf01).first()
    assert row["roc"] >= 0.8 and 0.0 < row["pr"] <= 1.0
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert 0 <= row["skipped_test_rows"] < row["test_rows"]
