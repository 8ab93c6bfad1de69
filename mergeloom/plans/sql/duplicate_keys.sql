-- The ten keys with the most canonical rows among keys with more than one.
SELECT k AS linkedin_id, rows::BIGINT AS rows FROM canonical WHERE rows > 1 ORDER BY rows DESC, k LIMIT 10
