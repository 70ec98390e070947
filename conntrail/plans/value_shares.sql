-- Count and share (4 decimals) of each value of five categorical columns.
WITH c AS (SELECT * FROM {cleaned:conn_log}),
long AS (
    SELECT 'proto' AS column_name, proto AS value FROM c
    UNION ALL SELECT 'service', service FROM c
    UNION ALL SELECT 'conn_state', conn_state FROM c
    UNION ALL SELECT 'history', history FROM c
    UNION ALL SELECT 'label', label FROM c
)
SELECT column_name, value, count(*)::BIGINT AS count,
       round(count(*) / (SELECT count(*) FROM c), 4) AS percent
FROM long GROUP BY column_name, value
