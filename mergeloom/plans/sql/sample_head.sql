-- The first 10,000 lines in file order that parse as JSON objects.
, head AS (SELECT line_id, line FROM feed1_lines ORDER BY file_name, line_no LIMIT 10000)
SELECT line_id FROM head WHERE json_valid(line) AND json_type(line) = 'OBJECT'
