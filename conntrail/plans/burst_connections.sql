-- Rows whose source made more than 1000 connections in the minute before.
SELECT uid, source_ip, dt, source_ip_count_last_min, source_ip_count_last_30_min
FROM (@source_activity_features) WHERE source_ip_count_last_min > 1000
