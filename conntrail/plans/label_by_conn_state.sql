SELECT conn_state, label, count(*)::BIGINT AS connections
FROM {cleaned:conn_log} GROUP BY conn_state, label
