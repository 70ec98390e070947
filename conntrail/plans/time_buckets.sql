SELECT uid, dt, day, hour, minute, second FROM {cleaned:conn_log}
