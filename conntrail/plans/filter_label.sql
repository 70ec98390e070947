SELECT uid, source_ip, dt, label FROM {cleaned:conn_log} WHERE label = 'Benign'
