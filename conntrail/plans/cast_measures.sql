SELECT uid, {read:duration} AS duration, {read:orig_bytes} AS orig_bytes, {read:resp_bytes} AS resp_bytes,
       {read:orig_pkts} AS orig_pkts, {read:orig_ip_bytes} AS orig_ip_bytes, {read:resp_pkts} AS resp_pkts,
       {read:resp_ip_bytes} AS resp_ip_bytes
FROM conn_log
