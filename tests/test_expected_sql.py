"""Every job with a SQL statement of its result returns the same rows as that SQL in DuckDB,
on the dirty sample tables and on a scale-factor folder."""

from __future__ import annotations

import pytest

from rowcompare import assert_same_rows, duck
from conntrail.plans import cleaning, expected_sql, features, incidents, profiles

JOBS = {
    "time_buckets": cleaning.time_bucket_table,
    "rename_endpoints": cleaning.renamed_log,
    "drop_static_columns": cleaning.static_free_log,
    "null_marker": cleaning.unmarked_log,
    "cast_measures": cleaning.log_measures,
    "fill_categorical": cleaning.filled_categories,
    "fill_numeric": cleaning.filled_measures,
    "epoch_to_timestamp": cleaning.event_times,
    "clean_connections": cleaning.cleaned_table,
    "binary_label": profiles.labelled_connections,
    "split_by_prefix": profiles.host_split,
    "filter_label": profiles.benign_connections,
    "split_class_balance": profiles.split_class_balance,
    "time_range": profiles.capture_time_range,
    "distinct_counts": profiles.cleaned_distinct_counts,
    "constant_columns": profiles.raw_constant_columns,
    "prune_constant_columns": profiles.raw_without_constants,
    "missing_counts": profiles.raw_missing_counts,
    "column_profile": profiles.raw_column_profile,
    "distinct_values": profiles.label_values,
    "count_benign": profiles.benign_count,
    "label_counts": profiles.label_counts,
    "traffic_over_time": profiles.traffic_over_time,
    "label_by_conn_state": profiles.label_by_conn_state,
    "value_shares": profiles.value_shares,
    "common_endpoints": profiles.common_endpoints,
    "endpoint_overlap": profiles.endpoint_overlap,
    "source_frequency_rank": profiles.source_frequency_rank,
    "first_connections": profiles.first_connections,
    "benign_share_by_hour": profiles.benign_share_by_hour,
    "category_drift": profiles.category_drift,
    "repeated_uids": profiles.repeated_uids,
    "source_activity_features": features.source_activity_table,
    "rolling_features": features.rolling_features_table,
    "rolling_features_as_written": features.rolling_features_as_written,
    "source_avg_bytes": features.source_avg_bytes,
    "source_avg_packets": features.source_avg_packets,
    "source_bytes_sum": features.source_bytes_sum,
    "destination_ip_counts": features.destination_ip_counts,
    "destination_port_counts": features.destination_port_counts,
    "burst_connections": features.burst_connections,
    "peak_source_activity": features.peak_source_activity,
    "source_fan_out": features.source_fan_out,
    "attack_episodes": features.attack_episodes,
    "beaconing_channels": features.beaconing_channels,
    "concurrent_connections": incidents.concurrent_connections,
    "attack_command_contacts": incidents.attack_command_contacts,
}

WITH_SQL = sorted(set(JOBS) & set(expected_sql.available()))


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_its_sql(spark, name, folder):
    from rowcompare import data_root

    data_dir = str(data_root() / folder)
    df = JOBS[name](spark, data_dir)
    assert_same_rows(df, duck(data_dir), expected_sql.load(name))
