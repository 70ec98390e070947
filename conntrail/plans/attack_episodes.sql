-- A new episode starts more than 30 minutes after the row before it; peers in time share one.
WITH c AS (
    SELECT * FROM {cleaned:conn_log} WHERE dt IS NOT NULL AND detailed_label IS NOT NULL
), s AS (
    SELECT *, CASE WHEN epoch(dt) - epoch(lag(dt) OVER (PARTITION BY source_ip, detailed_label ORDER BY dt)) <= 1800
                   THEN 0 ELSE 1 END AS starts FROM c
), e AS (
    SELECT *, sum(starts) OVER (PARTITION BY source_ip, detailed_label ORDER BY dt) AS episode FROM s
)
SELECT source_ip, detailed_label, min(dt) AS first_seen, max(dt) AS last_seen, count(*)::BIGINT AS connections,
       count(DISTINCT destination_ip)::BIGINT AS destinations, count(DISTINCT destination_port)::BIGINT AS ports
FROM e GROUP BY source_ip, detailed_label, episode
