-- Holdout rows with a category value that no main-capture row with a source has.
WITH tr AS (SELECT * FROM {cleaned:conn_log} WHERE source_ip IS NOT NULL),
h AS (SELECT * FROM {cleaned:holdout_log})
SELECT uid, proto, service, conn_state FROM h
WHERE proto NOT IN (SELECT proto FROM tr) OR service NOT IN (SELECT service FROM tr)
   OR conn_state NOT IN (SELECT conn_state FROM tr)
