SELECT uid, label, CAST(CASE WHEN label = 'Benign' THEN 1 ELSE 0 END AS INTEGER) AS good
FROM {cleaned:conn_log}
