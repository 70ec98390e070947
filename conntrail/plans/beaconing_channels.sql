-- Gaps between the distinct seconds in which a source contacts one address and port.
WITH s AS (
    SELECT source_ip, destination_ip, destination_port, dt, count(*) AS n FROM {cleaned:conn_log}
    WHERE dt IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL AND destination_port IS NOT NULL
    GROUP BY ALL
), g AS (
    SELECT *, epoch(dt) - epoch(lag(dt) OVER (PARTITION BY source_ip, destination_ip, destination_port ORDER BY dt)) AS gap FROM s
)
SELECT source_ip, destination_ip, destination_port, sum(n)::BIGINT AS connections, count(*)::BIGINT AS contacts,
       min(dt) AS first_seen, max(dt) AS last_seen, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_deviation,
       stddev_pop(gap) / avg(gap) AS irregularity
FROM g GROUP BY source_ip, destination_ip, destination_port HAVING count(*) >= 3
