-- ts as whole UTC seconds, and back as epoch seconds.
SELECT uid, ts, dt, epoch(dt)::BIGINT AS epoch_second
FROM (
    SELECT uid, ts,
        CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN make_timestamp(CAST(trunc(CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) * 1000000)
        END AS dt
    FROM conn_log
)
