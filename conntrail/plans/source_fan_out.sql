-- Distinct destinations of the same source in [t-60m, t-1] seconds.
WITH c AS (
    SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log}
)
SELECT c.* EXCLUDE (t),
    CASE WHEN t IS NULL THEN count(DISTINCT destination_ip) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(DISTINCT destination_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS distinct_dest_ips_last_min,
    CASE WHEN t IS NULL THEN count(DISTINCT destination_ip) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(DISTINCT destination_ip) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS distinct_dest_ips_last_30_min,
    CASE WHEN t IS NULL THEN count(DISTINCT destination_port) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(DISTINCT destination_port) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS distinct_dest_ports_last_min,
    CASE WHEN t IS NULL THEN count(DISTINCT destination_port) OVER (PARTITION BY source_ip, t IS NULL)
         ELSE count(DISTINCT destination_port) OVER (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS distinct_dest_ports_last_30_min
FROM c
