"""Physical plans: no Python in any job, cleaning without a shuffle, the
window form with one exchange per key, and pushed-down scans."""

from __future__ import annotations

from conntrail.operators import rolling
from conntrail.plans import cleaning, features, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_form_has_one_exchange_per_key(spark, sf001):
    df = features.feature_rows(spark, sf001, rolling.DEFAULT_FEATURES, strategy="window")
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 3


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(profiles.common_endpoints(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "id_orig_h" in scan and "id_resp_h" in scan and "duration" not in scan


def test_filters_on_raw_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from conntrail.sources.tables import read_raw_log

    df = read_raw_log(spark, sf001).where(F.col("service") == "dns")
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(service,dns)" in scan


def test_cleaning_has_no_exchange(spark, sf001):
    assert "Exchange" not in _plan(cleaning.cleaned_log(spark, sf001))
