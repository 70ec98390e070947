-- Earlier connections to the same destination address.
WITH c AS (SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log})
SELECT uid, destination_ip, dt,
    CASE WHEN t IS NULL THEN count(destination_ip) OVER (PARTITION BY destination_ip, t IS NULL) ELSE count(destination_ip) OVER (PARTITION BY destination_ip ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS dest_ip_count_last_min,
    CASE WHEN t IS NULL THEN count(destination_ip) OVER (PARTITION BY destination_ip, t IS NULL) ELSE count(destination_ip) OVER (PARTITION BY destination_ip ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS dest_ip_count_last_30_min
FROM c
