-- Canonical rows per key from staged key counts: a*b rows when both feeds hold the key, else a or b.
, per_key AS (
    SELECT k, sum(a)::BIGINT AS a, sum(b)::BIGINT AS b FROM (
        SELECT k, 1 AS a, 0 AS b FROM keys1 WHERE k IS NOT NULL
        UNION ALL
        SELECT k, 0, 1 FROM keys2 WHERE k IS NOT NULL) GROUP BY k
),
canonical AS (
    SELECT k, CASE WHEN a > 0 AND b > 0 THEN a * b WHEN a > 0 THEN a ELSE b END AS rows,
           CASE WHEN a > 0 AND b > 0 THEN 'source_1,source_2' WHEN a > 0 THEN 'source_1' ELSE 'source_2' END AS sources
    FROM per_key
)
