SELECT ts, uid, id_orig_h AS source_ip, id_orig_p AS source_port, id_resp_h AS destination_ip,
       id_resp_p AS destination_port, proto, service, duration, orig_bytes, resp_bytes, conn_state,
       local_orig, local_resp, missed_bytes, history, orig_pkts, orig_ip_bytes, resp_pkts,
       resp_ip_bytes, tunnel_parents, label, detailed_label
FROM conn_log
