-- The raw log without its constant columns (the four placeholder columns here).
SELECT ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p, proto, service, duration,
       orig_bytes, resp_bytes, conn_state, history, orig_pkts, orig_ip_bytes, resp_pkts,
       resp_ip_bytes, label, detailed_label
FROM conn_log
