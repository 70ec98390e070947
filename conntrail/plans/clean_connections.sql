SELECT * FROM {cleaned:conn_log}
