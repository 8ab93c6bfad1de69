-- Deliveries per UTC day: files, broken files, records and files that arrived out of name order.
, flagged AS (
    SELECT f.file_name, f.delivered_at, f.arr,
           EXISTS (SELECT 1 FROM feed2_files e WHERE e.delivered_at < f.delivered_at AND e.file_name > f.file_name) AS late
    FROM files2 f
)
SELECT CAST(timezone('UTC', delivered_at) AS DATE) AS delivery_date, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE arr IS NULL)::BIGINT AS broken, coalesce(sum(len(arr)), 0)::BIGINT AS records,
       count(*) FILTER (WHERE late)::BIGINT AS out_of_order
FROM flagged GROUP BY 1
