-- The latest second with a command contact before each attack, and the smallest address contacted then.
WITH r AS (SELECT * FROM {cleaned:conn_log} WHERE detailed_label IS NOT NULL), c AS (
    SELECT source_ip, dt, min(destination_ip) AS ip FROM r WHERE detailed_label = 'CommandControl' AND dt IS NOT NULL GROUP BY ALL
), a AS (SELECT * FROM r WHERE detailed_label <> 'CommandControl')
SELECT a.uid, a.source_ip, a.dt, a.detailed_label, c.dt AS command_at, c.ip AS command_ip, (epoch(a.dt) - epoch(c.dt))::BIGINT AS seconds_since
FROM a ASOF LEFT JOIN c ON a.source_ip = c.source_ip AND a.dt > c.dt
