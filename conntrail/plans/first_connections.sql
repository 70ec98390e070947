-- First 20 rows by dt (NULL first) then uid; later keys only settle ties.
SELECT CAST(row_number() OVER (ORDER BY dt ASC NULLS FIRST, uid ASC NULLS FIRST,
                               label ASC NULLS FIRST, source_ip ASC NULLS FIRST) AS INTEGER) AS position,
       uid, dt, source_ip, label
FROM {cleaned:conn_log}
ORDER BY position LIMIT 20
