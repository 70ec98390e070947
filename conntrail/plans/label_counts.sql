SELECT label, count(*)::BIGINT AS count FROM {cleaned:conn_log} GROUP BY label
