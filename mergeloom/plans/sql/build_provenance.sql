-- Contributing feeds, their ids and timestamps, merge times and document id of each merged row
-- (times as UTC wall-clock timestamps).
SELECT source_1_ref, source_2_ref,
       list_filter([CASE WHEN source_1_ref IS NOT NULL THEN 'source_1' END,
                    CASE WHEN source_2_ref IS NOT NULL THEN 'source_2' END], lambda x: x IS NOT NULL) AS source_systems,
       source_1_id, source_2_id, timezone('UTC', source_1_last_updated) AS source_1_last_updated,
       timezone('UTC', source_2_last_updated) AS source_2_last_updated,
       TIMESTAMP '2026-01-01 00:00:00' AS first_seen_at, TIMESTAMP '2026-01-01 00:00:00' AS last_merged_at,
       1::BIGINT AS record_version, linkedin_id AS firestore_doc_id
FROM merged
