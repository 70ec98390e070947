-- Distinct texts, missing cells and constancy of every raw column.
WITH d AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*))::BIGINT FROM conn_log)
    ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
), m AS (
    UNPIVOT (
        SELECT count_if(COLUMNS(*) IS NULL OR COLUMNS(*) = '-'
                        OR regexp_full_match(COLUMNS(*), '(?i)\s*[+-]?nan\s*'))::BIGINT
        FROM conn_log
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, distinct_count, missing_count, distinct_count = 1 AS is_constant
FROM d JOIN m USING (column_name)
