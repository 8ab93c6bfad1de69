-- Occurrences of each error over the merged rows.
SELECT field, error, count(*)::BIGINT AS occurrences FROM (
    SELECT 'last_updated' AS field, 'NULL_VALUE' AS error FROM merged WHERE e1 > 0
    UNION ALL
    SELECT 'full_name', 'EXTRA_WHITESPACE' FROM merged WHERE e2 > 0)
GROUP BY ALL ORDER BY occurrences DESC, field, error
