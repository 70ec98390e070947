SELECT DISTINCT label FROM {cleaned:conn_log}
