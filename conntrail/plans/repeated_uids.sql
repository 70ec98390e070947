-- uids with more than one cleaned row: rows, exact copies among them, distinct labels.
WITH d AS (SELECT *, count(*) AS n FROM {cleaned:conn_log} GROUP BY ALL)
SELECT uid, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS copies, count(DISTINCT label)::BIGINT AS labels
FROM d GROUP BY uid HAVING sum(n) > 1
