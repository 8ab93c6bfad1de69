-- Shape patterns of every top-level string field per feed: ASCII letters to A or a, digits to 9.
, fields AS (
    SELECT 'source_1' AS source, rec, unnest(json_keys(rec)) AS path FROM records1
    UNION ALL
    SELECT 'source_2', rec, unnest(json_keys(rec)) FROM records2 WHERE json_type(rec) = 'OBJECT'
),
strings AS (
    SELECT source, path, json_extract_string(rec, '$."' || path || '"') AS value
    FROM fields WHERE json_type(rec, '$."' || path || '"') = 'VARCHAR'
)
SELECT source, path,
       translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789',
                 'AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa9999999999') AS pattern,
       count(*)::BIGINT AS records
FROM strings GROUP BY ALL
