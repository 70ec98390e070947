-- Distinct sources and destinations (NULL as one value) and shared addresses.
WITH c AS (SELECT * FROM {cleaned:conn_log})
SELECT
    (SELECT count(*) FROM (SELECT DISTINCT source_ip FROM c))::BIGINT AS source_addresses,
    (SELECT count(*) FROM (SELECT DISTINCT destination_ip FROM c))::BIGINT AS destination_addresses,
    (SELECT count(*) FROM (SELECT DISTINCT source_ip FROM c WHERE source_ip IN
        (SELECT destination_ip FROM c WHERE destination_ip IS NOT NULL)))::BIGINT AS common_addresses
