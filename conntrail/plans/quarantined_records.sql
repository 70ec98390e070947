-- Records of each file's latest delivery with more fields than its header.
WITH l AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text FROM log_lines
), l2 AS (
    SELECT *, string_split(text, '|') AS fields, len(string_split(text, '|')) AS field_count FROM l
), d AS (
    SELECT file_name, arrived_at, regexp_replace(arg_min(line, line_no), '\r$', '') AS header_text
    FROM log_lines GROUP BY file_name, arrived_at
), d2 AS (
    SELECT *, list_transform(string_split(header_text, '|'), lambda x: translate(x, '.-', '__')) AS header_names,
           len(string_split(header_text, '|')) AS header_count,
           arrived_at = max(arrived_at) OVER (PARTITION BY file_name) AS latest_delivery
    FROM d
), c AS (
    SELECT l2.*, d2.header_text, d2.header_names, d2.header_count, d2.latest_delivery,
        CASE WHEN text = header_text THEN 'header'
             WHEN text = '' THEN 'blank'
             WHEN starts_with(text, '#') THEN 'comment'
             WHEN field_count > header_count THEN 'too_many_fields'
             WHEN field_count < header_count THEN 'too_few_fields'
             ELSE 'record' END AS kind
    FROM l2 JOIN d2 USING (file_name, arrived_at)
)
SELECT file_name, line_no, CAST(field_count AS INTEGER) AS field_count, CAST(header_count AS INTEGER) AS header_count, text
FROM c WHERE latest_delivery AND kind = 'too_many_fields'
