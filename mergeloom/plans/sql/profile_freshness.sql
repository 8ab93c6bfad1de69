-- Staged feed 1 rows by whole days from their last update to 2026-01-01 00:00 UTC.
, aged AS (
    SELECT floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_updated)) / 86400000000.0) AS age,
           last_updated
    FROM updated1 WHERE k IS NOT NULL
)
SELECT CASE WHEN last_updated IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age < 30 THEN 'under_30'
            WHEN age < 90 THEN '30_89' WHEN age < 180 THEN '90_179' WHEN age < 365 THEN '180_364'
            ELSE '365_plus' END AS bucket,
       count(*)::BIGINT AS rows
FROM aged GROUP BY 1
