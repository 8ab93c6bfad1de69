-- Records and JSON-null-or-absent counts per raw feed.
SELECT 'source_1' AS source, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.linkedinID'), 'NULL') = 'NULL')::BIGINT AS null_key,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.fullName'), 'NULL') = 'NULL')::BIGINT AS null_name,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.lastUpdated'), 'NULL') = 'NULL')::BIGINT AS null_last_updated,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.experienceList'), 'NULL') = 'NULL')::BIGINT AS null_experience
FROM records1
UNION ALL
SELECT 'source_2', count(*)::BIGINT,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.linkedin_id'), 'NULL') = 'NULL')::BIGINT,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.name'), 'NULL') = 'NULL')::BIGINT,
       NULL::BIGINT,
       count(*) FILTER (WHERE coalesce(json_type(rec, '$.experience'), 'NULL') = 'NULL')::BIGINT
FROM records2
