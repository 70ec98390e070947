-- Category indexes over training hosts: most frequent value 0, ties by value.
WITH tr AS (
    SELECT * FROM {cleaned:conn_log} WHERE source_ip IS NOT NULL AND NOT starts_with(source_ip, '10')
), long AS (
    SELECT 'proto' AS column_name, proto AS value FROM tr
    UNION ALL SELECT 'service', service FROM tr
    UNION ALL SELECT 'conn_state', conn_state FROM tr
), c AS (
    SELECT column_name, value, count(*)::BIGINT AS count FROM long GROUP BY ALL
)
SELECT column_name, value, count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) - 1)::DOUBLE AS category_index
FROM c
