-- All ten trailing features, each keyed as its name says; frames are [t-60m, t-1].
WITH c AS (SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log})
SELECT c.* EXCLUDE (t),
    CASE WHEN t IS NULL THEN count(source_ip) OVER (PARTITION BY source_ip, t IS NULL) ELSE count(source_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS source_ip_count_last_min,
    CASE WHEN t IS NULL THEN count(source_ip) OVER (PARTITION BY source_ip, t IS NULL) ELSE count(source_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS source_ip_count_last_30_min,
    CASE WHEN t IS NULL THEN count(destination_ip) OVER (PARTITION BY destination_ip, t IS NULL) ELSE count(destination_ip) OVER (PARTITION BY destination_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS dest_ip_count_last_min,
    CASE WHEN t IS NULL THEN count(destination_ip) OVER (PARTITION BY destination_ip, t IS NULL) ELSE count(destination_ip) OVER (PARTITION BY destination_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS dest_ip_count_last_30_min,
    CASE WHEN t IS NULL THEN count(destination_port) OVER (PARTITION BY destination_port, t IS NULL) ELSE count(destination_port) OVER (PARTITION BY destination_port ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS dest_port_count_last_min,
    CASE WHEN t IS NULL THEN count(destination_port) OVER (PARTITION BY destination_port, t IS NULL) ELSE count(destination_port) OVER (PARTITION BY destination_port ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS dest_port_count_last_30_min,
    CASE WHEN t IS NULL THEN avg(orig_ip_bytes) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_ip_bytes) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_bytes_last_min,
    CASE WHEN t IS NULL THEN avg(orig_ip_bytes) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_ip_bytes) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_bytes_last_30_min,
    CASE WHEN t IS NULL THEN avg(orig_pkts) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_pkts) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_pkts_last_min,
    CASE WHEN t IS NULL THEN avg(orig_pkts) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_pkts) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_pkts_last_30_min
FROM c
