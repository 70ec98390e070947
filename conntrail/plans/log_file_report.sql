-- Sections are numbered 0 to 6; within one, rows come by place (header position or minus the count), hour and value.
WITH k AS (
    SELECT * REPLACE (file_name || chr(9) || epoch_us(arrived_at) AS file_name) FROM (@scan_directory)
), c AS (SELECT * FROM {cleaned_lines:k}), r AS (
    SELECT file_name, 0 AS part, 'static' AS section, list_position(['ts', 'uid', 'id_orig_h', 'id_orig_p', 'id_resp_h', 'id_resp_p',
        'proto', 'service', 'duration', 'orig_bytes', 'resp_bytes', 'conn_state', 'local_orig', 'local_resp', 'missed_bytes', 'history',
        'orig_pkts', 'orig_ip_bytes', 'resp_pkts', 'resp_ip_bytes', 'tunnel_parents', 'label', 'detailed_label'], name) AS place,
        NULL::TIMESTAMP AS hour, name AS value, count(*) AS counts
    FROM (UNPIVOT k ON COLUMNS(* EXCLUDE (file_name, arrived_at, line_no)) INTO NAME name VALUE cell)
    GROUP BY file_name, name HAVING count(DISTINCT cell) = 1 AND place > 2
    UNION ALL SELECT file_name, 1, 'hour', 0, hour, label, count(*) FROM c GROUP BY ALL
    UNION ALL SELECT file_name, 2, 'proto', -count(*), NULL, proto, count(*) FROM c GROUP BY file_name, proto
    UNION ALL SELECT file_name, 3, 'service', -count(*), NULL, service, count(*) FROM c GROUP BY file_name, service
    UNION ALL SELECT file_name, 4, 'conn_state', -count(*), NULL, conn_state, count(*) FROM c GROUP BY file_name, conn_state
    UNION ALL SELECT file_name, 5, 'history', -count(*), NULL, history, count(*) FROM c GROUP BY file_name, history
    UNION ALL SELECT file_name, 6, 'label', -count(*), NULL, label, count(*) FROM c GROUP BY file_name, label
)
SELECT string_split(file_name, chr(9))[1] AS file_name, make_timestamp(string_split(file_name, chr(9))[2]::BIGINT) AS arrived_at,
       row_number() OVER (PARTITION BY file_name ORDER BY part, place, hour NULLS FIRST, value NULLS FIRST)::INT AS position,
       section, hour, value, counts::BIGINT AS counts
FROM r
