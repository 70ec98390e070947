SELECT CASE WHEN source_ip IS NULL THEN 'neither' WHEN starts_with(source_ip, '10') THEN 'test' ELSE 'train' END AS split,
       CAST(CASE WHEN label = 'Benign' THEN 1 ELSE 0 END AS INTEGER) AS good,
       count(*)::BIGINT AS rows
FROM {cleaned:conn_log} GROUP BY ALL
