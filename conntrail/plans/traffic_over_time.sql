-- Rows with a uid per label in each day, hour and minute bucket.
WITH c AS (SELECT * FROM {cleaned:conn_log})
SELECT 'day' AS grain, day AS bucket, label, count(uid)::BIGINT AS counts FROM c GROUP BY day, label
UNION ALL
SELECT 'hour', hour, label, count(uid)::BIGINT FROM c GROUP BY hour, label
UNION ALL
SELECT 'minute', minute, label, count(uid)::BIGINT FROM c GROUP BY minute, label
