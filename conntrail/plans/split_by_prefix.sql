SELECT uid, source_ip,
       CASE WHEN source_ip IS NULL THEN 'neither' WHEN starts_with(source_ip, '10') THEN 'test' ELSE 'train' END AS split
FROM {cleaned:conn_log}
