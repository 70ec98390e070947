-- Connections from the same source in [t-60m, t-1] seconds; NULL times of a
-- source share one frame that includes the row itself.
WITH c AS (
    SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log}
)
SELECT c.* EXCLUDE (t),
    CASE WHEN t IS NULL THEN count(source_ip) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(source_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS source_ip_count_last_min,
    CASE WHEN t IS NULL THEN count(source_ip) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(source_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS source_ip_count_last_30_min
FROM c
