-- Raw columns whose non-NULL cells hold exactly one text value.
WITH n AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*))::BIGINT FROM conn_log)
    ON COLUMNS(*) INTO NAME column_name VALUE n
), v AS (
    UNPIVOT (SELECT min(COLUMNS(*)) FROM conn_log)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT n.column_name, v.value FROM n JOIN v USING (column_name) WHERE n.n = 1
