SELECT nullif(COLUMNS(*), '-') FROM conn_log
