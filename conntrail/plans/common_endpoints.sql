SELECT DISTINCT s.source_ip, s.source_ip AS destination_ip
FROM {cleaned:conn_log} s
WHERE s.source_ip IN (SELECT destination_ip FROM {cleaned:conn_log} WHERE destination_ip IS NOT NULL)
