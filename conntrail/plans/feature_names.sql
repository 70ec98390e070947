-- Feature slots: one-hot levels except each column's last, then the numeric inputs.
WITH idx AS (@index_categories),
lv AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) AS levels,
           CASE column_name WHEN 'proto' THEN 0 WHEN 'service' THEN 1 ELSE 2 END AS pos
    FROM idx
), kept AS (
    SELECT * FROM lv WHERE category_index < levels - 1
), sizes AS (
    SELECT pos, count(*) AS n FROM kept GROUP BY pos
), numeric(i, feature) AS (
    VALUES (0, 'duration'), (1, 'orig_bytes'), (2, 'resp_bytes'), (3, 'orig_pkts'), (4, 'orig_ip_bytes'),
           (5, 'resp_pkts'), (6, 'resp_ip_bytes'), (7, 'source_ip_count_last_min'), (8, 'source_ip_count_last_30_min')
)
SELECT CAST(k.category_index + coalesce((SELECT sum(n) FROM sizes s WHERE s.pos < k.pos), 0) AS INTEGER) AS slot,
       k.column_name || '_' || k.value AS feature
FROM kept k
UNION ALL
SELECT CAST((SELECT count(*) FROM kept) + i AS INTEGER), feature FROM numeric
