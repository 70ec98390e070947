SELECT source_ip, connections,
       CAST(row_number() OVER (ORDER BY connections DESC, source_ip ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT source_ip, count(*)::BIGINT AS connections FROM {cleaned:conn_log} GROUP BY source_ip)
