SELECT min(dt) AS min_date, max(dt) AS max_date FROM {cleaned:conn_log}
