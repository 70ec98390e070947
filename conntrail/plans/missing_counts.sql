-- Missing cells per raw column: NULL, exactly '-', or text spelling NaN.
UNPIVOT (
    SELECT count_if(COLUMNS(*) IS NULL OR COLUMNS(*) = '-'
                    OR regexp_full_match(COLUMNS(*), '(?i)\s*[+-]?nan\s*'))::BIGINT
    FROM conn_log
) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
