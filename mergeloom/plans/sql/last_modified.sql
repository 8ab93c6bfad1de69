-- Latest of both feed timestamps (null as the epoch) and the merge time, per merged row.
SELECT source_1_ref, source_2_ref,
       timezone('UTC', greatest(coalesce(source_1_last_updated, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                                coalesce(source_2_last_updated, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                                TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS last_modified_at
FROM merged
