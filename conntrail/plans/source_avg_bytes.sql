-- Mean orig_ip_bytes of the same source in [t-60m, t-1].
WITH c AS (SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log})
SELECT uid, source_ip, dt,
    CASE WHEN t IS NULL THEN avg(orig_ip_bytes) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_ip_bytes) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_bytes_last_min,
    CASE WHEN t IS NULL THEN avg(orig_ip_bytes) OVER (PARTITION BY source_ip, t IS NULL) ELSE avg(orig_ip_bytes) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS source_ip_avg_bytes_last_30_min
FROM c
