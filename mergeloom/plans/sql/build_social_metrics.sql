-- Connections, followers and their observation time per staged record: feed 1's JSON integers
-- and lastUpdated, feed 2's integer text or numbers stamped with 2026-01-01 00:00 UTC.
, ints2 AS (
    SELECT r.file_name || '#' || r.record_index::VARCHAR AS record_ref,
           CASE WHEN json_type(r.rec, '$.connections') = 'VARCHAR' THEN json_extract_string(r.rec, '$.connections')
                WHEN json_type(r.rec, '$.connections') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.rec, '$.connections')::VARCHAR END AS c,
           CASE WHEN json_type(r.rec, '$.followers') = 'VARCHAR' THEN json_extract_string(r.rec, '$.followers')
                WHEN json_type(r.rec, '$.followers') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.rec, '$.followers')::VARCHAR END AS f
    FROM records2 r JOIN keys2 k2 ON r.file_name = k2.file_name AND r.record_index = k2.record_index
    WHERE k2.k IS NOT NULL
)
SELECT 'source_1' AS source_system, line_id::VARCHAR AS record_ref,
       CASE WHEN json_type(rec, '$.linkedinConnections') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.linkedinConnections') AS BIGINT) END AS connections,
       CASE WHEN json_type(rec, '$.linkedinFollowers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.linkedinFollowers') AS BIGINT) END AS followers,
       timezone('UTC', last_updated) AS metrics_as_of
FROM updated1 WHERE k IS NOT NULL
UNION ALL
SELECT 'source_2', record_ref,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS BIGINT) END,
       CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END,
       TIMESTAMP '2026-01-01 00:00:00'
FROM ints2
