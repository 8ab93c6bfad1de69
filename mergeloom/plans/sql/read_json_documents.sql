-- One row per feed 2 record with three string fields and the experience element count.
SELECT file_name, record_index::BIGINT AS record_index,
       CASE WHEN json_type(rec, '$.linkedin_id') = 'VARCHAR' THEN json_extract_string(rec, '$.linkedin_id') END AS linkedin_id,
       CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS name,
       CASE WHEN json_type(rec, '$.position') = 'VARCHAR' THEN json_extract_string(rec, '$.position') END AS position,
       CASE WHEN json_type(rec, '$.experience') = 'ARRAY' THEN json_array_length(rec, '$.experience') END::INTEGER AS experience_entries
FROM records2
