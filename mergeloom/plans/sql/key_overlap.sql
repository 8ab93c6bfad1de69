-- Distinct JSON-string keys only in feed 1, only in feed 2, and in both.
, d1 AS (SELECT DISTINCT k FROM keys1 WHERE k IS NOT NULL),
d2 AS (SELECT DISTINCT k FROM keys2 WHERE k IS NOT NULL)
SELECT
    (SELECT count(*) FROM d1 WHERE k NOT IN (SELECT k FROM d2))::BIGINT AS only_1,
    (SELECT count(*) FROM d2 WHERE k NOT IN (SELECT k FROM d1))::BIGINT AS only_2,
    (SELECT count(*) FROM d1 WHERE k IN (SELECT k FROM d2))::BIGINT AS both
