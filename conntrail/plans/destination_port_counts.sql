-- Earlier connections to the same destination port.
WITH c AS (SELECT *, epoch(dt)::BIGINT AS t FROM {cleaned:conn_log})
SELECT uid, destination_port, dt,
    CASE WHEN t IS NULL THEN count(destination_port) OVER (PARTITION BY destination_port, t IS NULL) ELSE count(destination_port) OVER (PARTITION BY destination_port ORDER BY t RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) END
        AS dest_port_count_last_min,
    CASE WHEN t IS NULL THEN count(destination_port) OVER (PARTITION BY destination_port, t IS NULL) ELSE count(destination_port) OVER (PARTITION BY destination_port ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING) END
        AS dest_port_count_last_30_min
FROM c
