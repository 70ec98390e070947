-- The latest delivery of each file, records with too many fields left out, cleaned.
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
, recs AS (
SELECT file_name, line_no,
    nullif(CASE WHEN list_position(header_names, 'ts') IS NOT NULL AND list_position(header_names, 'ts') <= field_count THEN fields[list_position(header_names, 'ts')] END, '') AS ts,
    nullif(CASE WHEN list_position(header_names, 'uid') IS NOT NULL AND list_position(header_names, 'uid') <= field_count THEN fields[list_position(header_names, 'uid')] END, '') AS uid,
    nullif(CASE WHEN list_position(header_names, 'id_orig_h') IS NOT NULL AND list_position(header_names, 'id_orig_h') <= field_count THEN fields[list_position(header_names, 'id_orig_h')] END, '') AS id_orig_h,
    nullif(CASE WHEN list_position(header_names, 'id_orig_p') IS NOT NULL AND list_position(header_names, 'id_orig_p') <= field_count THEN fields[list_position(header_names, 'id_orig_p')] END, '') AS id_orig_p,
    nullif(CASE WHEN list_position(header_names, 'id_resp_h') IS NOT NULL AND list_position(header_names, 'id_resp_h') <= field_count THEN fields[list_position(header_names, 'id_resp_h')] END, '') AS id_resp_h,
    nullif(CASE WHEN list_position(header_names, 'id_resp_p') IS NOT NULL AND list_position(header_names, 'id_resp_p') <= field_count THEN fields[list_position(header_names, 'id_resp_p')] END, '') AS id_resp_p,
    nullif(CASE WHEN list_position(header_names, 'proto') IS NOT NULL AND list_position(header_names, 'proto') <= field_count THEN fields[list_position(header_names, 'proto')] END, '') AS proto,
    nullif(CASE WHEN list_position(header_names, 'service') IS NOT NULL AND list_position(header_names, 'service') <= field_count THEN fields[list_position(header_names, 'service')] END, '') AS service,
    nullif(CASE WHEN list_position(header_names, 'duration') IS NOT NULL AND list_position(header_names, 'duration') <= field_count THEN fields[list_position(header_names, 'duration')] END, '') AS duration,
    nullif(CASE WHEN list_position(header_names, 'orig_bytes') IS NOT NULL AND list_position(header_names, 'orig_bytes') <= field_count THEN fields[list_position(header_names, 'orig_bytes')] END, '') AS orig_bytes,
    nullif(CASE WHEN list_position(header_names, 'resp_bytes') IS NOT NULL AND list_position(header_names, 'resp_bytes') <= field_count THEN fields[list_position(header_names, 'resp_bytes')] END, '') AS resp_bytes,
    nullif(CASE WHEN list_position(header_names, 'conn_state') IS NOT NULL AND list_position(header_names, 'conn_state') <= field_count THEN fields[list_position(header_names, 'conn_state')] END, '') AS conn_state,
    nullif(CASE WHEN list_position(header_names, 'local_orig') IS NOT NULL AND list_position(header_names, 'local_orig') <= field_count THEN fields[list_position(header_names, 'local_orig')] END, '') AS local_orig,
    nullif(CASE WHEN list_position(header_names, 'local_resp') IS NOT NULL AND list_position(header_names, 'local_resp') <= field_count THEN fields[list_position(header_names, 'local_resp')] END, '') AS local_resp,
    nullif(CASE WHEN list_position(header_names, 'missed_bytes') IS NOT NULL AND list_position(header_names, 'missed_bytes') <= field_count THEN fields[list_position(header_names, 'missed_bytes')] END, '') AS missed_bytes,
    nullif(CASE WHEN list_position(header_names, 'history') IS NOT NULL AND list_position(header_names, 'history') <= field_count THEN fields[list_position(header_names, 'history')] END, '') AS history,
    nullif(CASE WHEN list_position(header_names, 'orig_pkts') IS NOT NULL AND list_position(header_names, 'orig_pkts') <= field_count THEN fields[list_position(header_names, 'orig_pkts')] END, '') AS orig_pkts,
    nullif(CASE WHEN list_position(header_names, 'orig_ip_bytes') IS NOT NULL AND list_position(header_names, 'orig_ip_bytes') <= field_count THEN fields[list_position(header_names, 'orig_ip_bytes')] END, '') AS orig_ip_bytes,
    nullif(CASE WHEN list_position(header_names, 'resp_pkts') IS NOT NULL AND list_position(header_names, 'resp_pkts') <= field_count THEN fields[list_position(header_names, 'resp_pkts')] END, '') AS resp_pkts,
    nullif(CASE WHEN list_position(header_names, 'resp_ip_bytes') IS NOT NULL AND list_position(header_names, 'resp_ip_bytes') <= field_count THEN fields[list_position(header_names, 'resp_ip_bytes')] END, '') AS resp_ip_bytes,
    nullif(CASE WHEN list_position(header_names, 'tunnel_parents') IS NOT NULL AND list_position(header_names, 'tunnel_parents') <= field_count THEN fields[list_position(header_names, 'tunnel_parents')] END, '') AS tunnel_parents,
    nullif(CASE WHEN list_position(header_names, 'label') IS NOT NULL AND list_position(header_names, 'label') <= field_count THEN fields[list_position(header_names, 'label')] END, '') AS label,
    nullif(CASE WHEN list_position(header_names, 'detailed_label') IS NOT NULL AND list_position(header_names, 'detailed_label') <= field_count THEN fields[list_position(header_names, 'detailed_label')] END, '') AS detailed_label
FROM c WHERE latest_delivery AND kind IN ('record', 'too_few_fields')
)
SELECT * FROM {cleaned_lines:recs}
