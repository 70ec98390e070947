SELECT uid, coalesce(nullif(proto, '-'), 'missing') AS proto, coalesce(nullif(service, '-'), 'missing') AS service,
       coalesce(nullif(conn_state, '-'), 'missing') AS conn_state, coalesce(nullif(label, '-'), 'missing') AS label
FROM conn_log
