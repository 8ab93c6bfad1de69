-- Merged rows named by their source records, with the key and its MD5.
SELECT source_1_ref, source_2_ref, linkedin_id, md5(linkedin_id) AS canonical_id FROM merged
