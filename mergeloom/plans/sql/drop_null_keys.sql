-- Records, kept and dropped per feed; a key that is not a JSON string is dropped.
SELECT 'source_1' AS source_system, count(*)::BIGINT AS records, count(k)::BIGINT AS kept,
       (count(*) - count(k))::BIGINT AS dropped FROM keys1
UNION ALL
SELECT 'source_2', count(*)::BIGINT, count(k)::BIGINT, (count(*) - count(k))::BIGINT FROM keys2
