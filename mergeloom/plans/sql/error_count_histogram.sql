-- Merged rows per number of normalization errors.
SELECT (e1 + e2)::INTEGER AS errors, count(*)::BIGINT AS rows FROM merged GROUP BY 1 ORDER BY 1
