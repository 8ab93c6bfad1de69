-- Merged rows with at least one normalization error.
SELECT source_1_ref, source_2_ref, linkedin_id, (e1 + e2)::INTEGER AS error_count FROM merged WHERE e1 + e2 > 0
