-- Lines without one trailing CR, split on every '|'.
SELECT line_id, file_name, line_no, CAST(len(string_split(regexp_replace(line, '\r$', ''), '|')) AS INTEGER) AS field_count,
       string_split(regexp_replace(line, '\r$', ''), '|') AS fields
FROM log_lines
