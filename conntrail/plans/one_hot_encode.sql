-- One-hot arrays (last level dropped) of train and test rows whose values training has.
WITH c AS (SELECT * FROM {cleaned:conn_log} WHERE source_ip IS NOT NULL),
idx AS (@index_categories),
lv AS (SELECT column_name, count(*) AS levels FROM idx GROUP BY column_name),
p AS (
    SELECT c.uid, ip.category_index AS pi, isv.category_index AS si, ic.category_index AS ci
    FROM c
    JOIN idx ip ON ip.column_name = 'proto' AND ip.value = c.proto
    JOIN idx isv ON isv.column_name = 'service' AND isv.value = c.service
    JOIN idx ic ON ic.column_name = 'conn_state' AND ic.value = c.conn_state
)
SELECT uid,
    list_transform(range((SELECT levels FROM lv WHERE column_name = 'proto') - 1),
                   lambda i: CASE WHEN i = pi THEN 1.0 ELSE 0.0 END::DOUBLE) AS proto_one_hot,
    list_transform(range((SELECT levels FROM lv WHERE column_name = 'service') - 1),
                   lambda i: CASE WHEN i = si THEN 1.0 ELSE 0.0 END::DOUBLE) AS service_one_hot,
    list_transform(range((SELECT levels FROM lv WHERE column_name = 'conn_state') - 1),
                   lambda i: CASE WHEN i = ci THEN 1.0 ELSE 0.0 END::DOUBLE) AS conn_state_one_hot
FROM p
