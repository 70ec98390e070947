SELECT hour, count(*)::BIGINT AS connections, count_if(label = 'Benign')::BIGINT AS benign,
       round(count_if(label = 'Benign') / count(*), 4) AS benign_share
FROM {cleaned:conn_log} WHERE hour IS NOT NULL GROUP BY hour
