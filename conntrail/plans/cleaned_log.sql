-- The cleaned rows of a raw connection log: '-' becomes NULL everywhere,
-- endpoints get plain names, placeholder columns are dropped, measures read
-- as decimal numbers with NULL/NaN/unreadable set to -999999, missing
-- categories become 'missing', and dt is ts cut to whole UTC seconds.
SELECT
    ts, uid, source_ip, source_port, destination_ip, destination_port,
    coalesce(proto, 'missing') AS proto,
    coalesce(service, 'missing') AS service,
    duration, orig_bytes, resp_bytes,
    coalesce(conn_state, 'missing') AS conn_state,
    history, orig_pkts, orig_ip_bytes, resp_pkts, resp_ip_bytes,
    coalesce(label, 'missing') AS label,
    detailed_label,
    dt,
    date_trunc('day', dt) AS day,
    date_trunc('hour', dt) AS hour,
    date_trunc('minute', dt) AS minute,
    date_trunc('second', dt) AS second
FROM (
    SELECT
        nullif(ts, '-') AS ts,
        nullif(uid, '-') AS uid,
        nullif(id_orig_h, '-') AS source_ip,
        nullif(id_orig_p, '-') AS source_port,
        nullif(id_resp_h, '-') AS destination_ip,
        nullif(id_resp_p, '-') AS destination_port,
        nullif(proto, '-') AS proto,
        nullif(service, '-') AS service,
        nullif(conn_state, '-') AS conn_state,
        nullif(history, '-') AS history,
        nullif(label, '-') AS label,
        nullif(detailed_label, '-') AS detailed_label,
        {measure:duration} AS duration,
        {measure:orig_bytes} AS orig_bytes,
        {measure:resp_bytes} AS resp_bytes,
        {measure:orig_pkts} AS orig_pkts,
        {measure:orig_ip_bytes} AS orig_ip_bytes,
        {measure:resp_pkts} AS resp_pkts,
        {measure:resp_ip_bytes} AS resp_ip_bytes,
        CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN make_timestamp(CAST(trunc(CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) * 1000000)
        END AS dt
    FROM {table}
)
