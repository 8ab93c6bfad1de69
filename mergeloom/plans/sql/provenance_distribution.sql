-- Canonical rows per combination of contributing feeds.
SELECT sources, sum(rows)::BIGINT AS rows FROM canonical GROUP BY sources ORDER BY rows DESC, sources
