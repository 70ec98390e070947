-- Exact distinct non-NULL values of every cleaned column.
UNPIVOT (SELECT count(DISTINCT COLUMNS(*))::BIGINT FROM {cleaned:conn_log})
ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
