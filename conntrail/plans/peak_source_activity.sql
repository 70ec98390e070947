SELECT source_ip, count(*)::BIGINT AS connections, max(source_ip_count_last_min) AS peak_last_min,
       min(dt) AS first_seen, max(dt) AS last_seen
FROM (@source_activity_features) WHERE source_ip IS NOT NULL GROUP BY source_ip
