-- Location of every staged record: feed 1's text, country, region, locality and ids; feed 2's
-- text, city as locality and country code.
SELECT 'source_1' AS source_system, line_id::VARCHAR AS record_ref,
       CASE WHEN json_type(rec, '$.location') = 'VARCHAR' THEN json_extract_string(rec, '$.location') END AS display_string,
       CASE WHEN json_type(rec, '$.locationDetails.country.name') = 'VARCHAR' THEN json_extract_string(rec, '$.locationDetails.country.name') END AS country,
       CASE WHEN json_type(rec, '$.locationDetails.region.name') = 'VARCHAR' THEN json_extract_string(rec, '$.locationDetails.region.name') END AS region,
       CASE WHEN json_type(rec, '$.locationDetails.locality.name') = 'VARCHAR' THEN json_extract_string(rec, '$.locationDetails.locality.name') END AS locality,
       NULL::VARCHAR AS country_code,
       CASE WHEN json_type(rec, '$.locationIDList') = 'ARRAY' THEN
           list_transform(json_extract(rec, '$.locationIDList[*]'),
                          lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x AS BIGINT) END)
            ELSE []::BIGINT[] END AS location_ids
FROM records1 JOIN keys1 USING (line_id) WHERE k IS NOT NULL
UNION ALL
SELECT 'source_2', r.file_name || '#' || r.record_index::VARCHAR,
       CASE WHEN json_type(r.rec, '$.location') = 'VARCHAR' THEN json_extract_string(r.rec, '$.location') END,
       NULL::VARCHAR, NULL::VARCHAR,
       CASE WHEN json_type(r.rec, '$.city') = 'VARCHAR' THEN json_extract_string(r.rec, '$.city') END,
       CASE WHEN json_type(r.rec, '$.country_code') = 'VARCHAR' THEN json_extract_string(r.rec, '$.country_code') END,
       []::BIGINT[]
FROM records2 r JOIN keys2 k2 ON r.file_name = k2.file_name AND r.record_index = k2.record_index
WHERE k2.k IS NOT NULL
