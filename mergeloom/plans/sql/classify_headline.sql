-- Job category of every staged record: the first category, in priority order, with a keyword
-- contained in the lower-cased headline (feed 1 headline, feed 2 position); 'Other' otherwise.
, headlines AS (
    SELECT 'source_1' AS source_system, k1.line_id::VARCHAR AS record_ref,
           CASE WHEN json_type(r.rec, '$.headline') = 'VARCHAR' THEN json_extract_string(r.rec, '$.headline') END AS headline
    FROM records1 r JOIN keys1 k1 USING (line_id) WHERE k1.k IS NOT NULL
    UNION ALL
    SELECT 'source_2', r.file_name || '#' || r.record_index::VARCHAR,
           CASE WHEN json_type(r.rec, '$.position') = 'VARCHAR' THEN json_extract_string(r.rec, '$.position') END
    FROM records2 r JOIN keys2 k2 ON r.file_name = k2.file_name AND r.record_index = k2.record_index
    WHERE k2.k IS NOT NULL
),
lowered AS (SELECT *, lower(headline) AS h FROM headlines)
SELECT source_system, record_ref, headline,
       CASE WHEN h IS NULL THEN 'Other'
                WHEN contains(h, 'software') OR contains(h, 'engineer') OR contains(h, 'developer') OR contains(h, 'swe') OR contains(h, 'backend') OR contains(h, 'frontend') OR contains(h, 'full stack') OR contains(h, 'fullstack') THEN 'Software Engineering'
                WHEN contains(h, 'data scien') OR contains(h, 'machine learning') OR contains(h, 'ml engineer') OR contains(h, 'data analyst') OR contains(h, 'analytics') THEN 'Data Science'
                WHEN contains(h, 'product manag') OR contains(h, 'product lead') OR contains(h, 'product owner') THEN 'Product Management'
                WHEN contains(h, 'design') OR contains(h, 'ux') OR contains(h, 'ui') OR contains(h, 'creative') THEN 'Design'
                WHEN contains(h, 'sales') OR contains(h, 'account exec') OR contains(h, 'business develop') OR contains(h, 'bdr') THEN 'Sales'
                WHEN contains(h, 'marketing') OR contains(h, 'growth') OR contains(h, 'brand') OR contains(h, 'content') THEN 'Marketing'
                WHEN contains(h, 'finance') OR contains(h, 'accounting') OR contains(h, 'fp&a') OR contains(h, 'controller') THEN 'Finance'
                WHEN contains(h, 'hr ') OR contains(h, 'human resources') OR contains(h, 'recruiter') OR contains(h, 'talent') OR contains(h, 'people ops') THEN 'Human Resources'
                WHEN contains(h, 'operations') OR contains(h, 'ops manager') OR contains(h, 'logistics') OR contains(h, 'supply chain') THEN 'Operations'
                WHEN contains(h, 'ceo') OR contains(h, 'cto') OR contains(h, 'cfo') OR contains(h, 'coo') OR contains(h, 'founder') OR contains(h, 'co-founder') OR contains(h, 'vp ') OR contains(h, 'vice president') OR contains(h, 'director') OR contains(h, 'head of') THEN 'Executive'
                ELSE 'Other' END AS primary_portfolio
FROM lowered
