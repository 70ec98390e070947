-- Category counts in the main and holdout captures, 0 where absent.
WITH m AS (
    SELECT 'proto' AS column_name, proto AS value FROM {cleaned:conn_log}
    UNION ALL SELECT 'service', service FROM {cleaned:conn_log}
    UNION ALL SELECT 'conn_state', conn_state FROM {cleaned:conn_log}
), h AS (
    SELECT 'proto' AS column_name, proto AS value FROM {cleaned:holdout_log}
    UNION ALL SELECT 'service', service FROM {cleaned:holdout_log}
    UNION ALL SELECT 'conn_state', conn_state FROM {cleaned:holdout_log}
), mc AS (SELECT column_name, value, count(*) AS n FROM m GROUP BY ALL),
   hc AS (SELECT column_name, value, count(*) AS n FROM h GROUP BY ALL)
SELECT coalesce(mc.column_name, hc.column_name) AS column_name,
       coalesce(mc.value, hc.value) AS value,
       coalesce(mc.n, 0)::BIGINT AS main_count,
       coalesce(hc.n, 0)::BIGINT AS holdout_count
FROM mc FULL OUTER JOIN hc ON mc.column_name = hc.column_name AND mc.value IS NOT DISTINCT FROM hc.value
