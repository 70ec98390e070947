SELECT uid, {measure:duration} AS duration, {measure:orig_bytes} AS orig_bytes, {measure:resp_bytes} AS resp_bytes,
       {measure:orig_pkts} AS orig_pkts, {measure:orig_ip_bytes} AS orig_ip_bytes, {measure:resp_pkts} AS resp_pkts,
       {measure:resp_ip_bytes} AS resp_ip_bytes
FROM conn_log
