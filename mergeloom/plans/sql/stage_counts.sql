-- Rows in each layer of the merge.
SELECT 'raw_source_1' AS layer, (SELECT count(*) FROM records1)::BIGINT AS row_count
UNION ALL SELECT 'raw_source_2', (SELECT count(*) FROM records2)::BIGINT
UNION ALL SELECT 'stg_source_1', (SELECT count(k) FROM keys1)::BIGINT
UNION ALL SELECT 'stg_source_2', (SELECT count(k) FROM keys2)::BIGINT
UNION ALL SELECT 'people_canonical', (SELECT sum(rows) FROM canonical)::BIGINT
