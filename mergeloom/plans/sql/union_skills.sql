-- Distinct non-null skills of each merged row, sorted by code point (feed 2 brings none).
SELECT source_1_ref, source_2_ref, skills FROM merged
