-- Feature arrays: one-hot blocks, the seven measures and both source counts.
WITH c AS (SELECT * FROM (@source_activity_features) WHERE source_ip IS NOT NULL),
idx AS (@index_categories),
lv AS (SELECT column_name, count(*) AS levels FROM idx GROUP BY column_name),
p AS (
    SELECT c.*, ip.category_index AS pi, isv.category_index AS si, ic.category_index AS ci
    FROM c
    JOIN idx ip ON ip.column_name = 'proto' AND ip.value = c.proto
    JOIN idx isv ON isv.column_name = 'service' AND isv.value = c.service
    JOIN idx ic ON ic.column_name = 'conn_state' AND ic.value = c.conn_state
)
SELECT uid,
    CASE WHEN starts_with(source_ip, '10') THEN 'test' ELSE 'train' END AS split,
    CAST(CASE WHEN label = 'Benign' THEN 1 ELSE 0 END AS INTEGER) AS good,
    list_concat(
        list_transform(range((SELECT levels FROM lv WHERE column_name = 'proto') - 1),
                       lambda i: CASE WHEN i = pi THEN 1.0 ELSE 0.0 END::DOUBLE),
        list_transform(range((SELECT levels FROM lv WHERE column_name = 'service') - 1),
                       lambda i: CASE WHEN i = si THEN 1.0 ELSE 0.0 END::DOUBLE),
        list_transform(range((SELECT levels FROM lv WHERE column_name = 'conn_state') - 1),
                       lambda i: CASE WHEN i = ci THEN 1.0 ELSE 0.0 END::DOUBLE),
        [duration, orig_bytes, resp_bytes, orig_pkts, orig_ip_bytes, resp_pkts, resp_ip_bytes,
         source_ip_count_last_min::DOUBLE, source_ip_count_last_30_min::DOUBLE]
    ) AS features
FROM p
WHERE NOT (isnan(duration) OR isnan(orig_bytes) OR isnan(resp_bytes) OR isnan(orig_pkts)
           OR isnan(orig_ip_bytes) OR isnan(resp_pkts) OR isnan(resp_ip_bytes))
