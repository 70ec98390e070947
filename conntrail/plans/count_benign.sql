SELECT count_if(label = 'Benign')::BIGINT AS benign_rows FROM {cleaned:conn_log}
