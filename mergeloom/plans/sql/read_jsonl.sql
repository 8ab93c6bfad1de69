-- Feed 1 records with string fields, JSON-integer counts and the company count.
SELECT line_id,
       CASE WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id') END AS source_id,
       CASE WHEN json_type(rec, '$.linkedinID') = 'VARCHAR' THEN json_extract_string(rec, '$.linkedinID') END AS linkedin_id,
       CASE WHEN json_type(rec, '$.fullName') = 'VARCHAR' THEN json_extract_string(rec, '$.fullName') END AS full_name,
       CASE WHEN json_type(rec, '$.lastUpdated') = 'VARCHAR' THEN json_extract_string(rec, '$.lastUpdated') END AS last_updated,
       CASE WHEN json_type(rec, '$.linkedinConnections') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.linkedinConnections')::BIGINT END AS connections,
       CASE WHEN json_type(rec, '$.linkedinFollowers') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.linkedinFollowers')::BIGINT END AS followers,
       CASE WHEN json_type(rec, '$.experienceList') = 'ARRAY' THEN json_array_length(rec, '$.experienceList') END::INTEGER AS companies
FROM records1
