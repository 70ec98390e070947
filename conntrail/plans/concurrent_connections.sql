-- Every start is compared with all connections of its source.
WITH r AS (
    SELECT source_ip, uid, epoch(dt)::BIGINT AS s,
           epoch(dt) + CASE WHEN duration > 0 THEN duration ELSE 0 END AS e, row_number() OVER () AS nr
    FROM {cleaned:conn_log} WHERE dt IS NOT NULL AND source_ip IS NOT NULL
), c AS (
    SELECT source_ip, min(s) AS s, max(e) AS e FROM r GROUP BY source_ip, coalesce(uid, 'row ' || nr)
), o AS (
    SELECT a.source_ip, a.s, count(*) AS n
    FROM (SELECT DISTINCT source_ip, s FROM c) a JOIN c b ON a.source_ip = b.source_ip AND b.s <= a.s AND a.s <= b.e
    GROUP BY ALL
)
SELECT source_ip, (SELECT count(*) FROM c WHERE c.source_ip = o.source_ip)::BIGINT AS connections,
       max(n)::BIGINT AS peak_connections, make_timestamp(arg_min(s, (-n, s)) * 1000000) AS peak_at
FROM o GROUP BY source_ip
