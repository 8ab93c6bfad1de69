-- Staged records with their normalization errors, and the merged rows of both feeds.
, staged1 AS (
    SELECT line_id::VARCHAR AS ref, k, CASE WHEN last_updated IS NULL THEN 1 ELSE 0 END AS e, last_updated,
           CASE WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id')
                WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(rec, '$.id')::VARCHAR END AS id,
           CASE WHEN json_type(rec, '$.skills') = 'ARRAY' THEN
               list_sort(list_distinct(list_filter(list_transform(json_extract(rec, '$.skills[*]'),
                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
                   lambda y: y IS NOT NULL))) ELSE [] END AS skills,
           CASE WHEN json_type(rec, '$.computed_likelyToExplore') = 'BOOLEAN' THEN json_extract(rec, '$.computed_likelyToExplore')::BOOLEAN END AS likely_to_explore,
           CASE WHEN json_type(rec, '$.computed_recentlyLeftCompany') = 'BOOLEAN' THEN json_extract(rec, '$.computed_recentlyLeftCompany')::BOOLEAN END AS recently_left_company,
           CASE WHEN json_type(rec, '$.computed_potentialToLeave') = 'BOOLEAN' THEN json_extract(rec, '$.computed_potentialToLeave')::BOOLEAN END AS potential_to_leave,
           CASE WHEN json_type(rec, '$.computed_priorBackedFounder') = 'BOOLEAN' THEN json_extract(rec, '$.computed_priorBackedFounder')::BOOLEAN END AS prior_backed_founder,
           CASE WHEN json_type(rec, '$.computed_unicornEarlyEngineer') = 'BOOLEAN' THEN json_extract(rec, '$.computed_unicornEarlyEngineer')::BOOLEAN END AS unicorn_early_engineer,
           CASE WHEN json_type(rec, '$.computed_bigTechAlumPrivate') = 'BOOLEAN' THEN json_extract(rec, '$.computed_bigTechAlumPrivate')::BOOLEAN END AS big_tech_alum_private,
           CASE WHEN json_type(rec, '$.computed_bigTechAlumPublic') = 'BOOLEAN' THEN json_extract(rec, '$.computed_bigTechAlumPublic')::BOOLEAN END AS big_tech_alum_public
    FROM updated1 WHERE k IS NOT NULL
),
staged2 AS (
    SELECT r.file_name || '#' || r.record_index::VARCHAR AS ref, k.k,
           CASE WHEN json_type(r.rec, '$.name') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(r.rec, '$.name'), '[ \t\n\r\f]{2,}') THEN 1 ELSE 0 END AS e,
           CASE WHEN json_type(r.rec, '$.id') = 'VARCHAR' THEN json_extract_string(r.rec, '$.id')
                WHEN json_type(r.rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(r.rec, '$.id')::VARCHAR END AS id,
           CASE WHEN json_type(r.rec, '$.certifications') = 'ARRAY' THEN json_array_length(r.rec, '$.certifications') ELSE 0 END AS certifications
    FROM records2 r JOIN keys2 k ON r.file_name = k.file_name AND r.record_index = k.record_index
    WHERE k.k IS NOT NULL
),
merged AS (
    SELECT s1.ref AS source_1_ref, s2.ref AS source_2_ref, coalesce(s1.k, s2.k) AS linkedin_id,
           coalesce(s1.e, 0) AS e1, coalesce(s2.e, 0) AS e2, s1.id AS source_1_id, s2.id AS source_2_id,
           s1.last_updated AS source_1_last_updated,
           CASE WHEN s2.ref IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS source_2_last_updated,
           coalesce(s1.skills, []::VARCHAR[]) AS skills, coalesce(s2.certifications, 0) AS certifications_count,
           s1.likely_to_explore, s1.recently_left_company, s1.potential_to_leave, s1.prior_backed_founder, s1.unicorn_early_engineer, s1.big_tech_alum_private, s1.big_tech_alum_public
    FROM staged1 s1 FULL OUTER JOIN staged2 s2 ON s1.k = s2.k
)
