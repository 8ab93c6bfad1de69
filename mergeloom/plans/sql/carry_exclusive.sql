-- Certification count from feed 2 and the seven signal flags from feed 1 of each merged row.
SELECT source_1_ref, source_2_ref, certifications_count::INTEGER AS certifications_count,
       likely_to_explore AS computed_signals_likely_to_explore,
       recently_left_company AS computed_signals_recently_left_company,
       potential_to_leave AS computed_signals_potential_to_leave,
       prior_backed_founder AS computed_signals_prior_backed_founder,
       unicorn_early_engineer AS computed_signals_unicorn_early_engineer,
       big_tech_alum_private AS computed_signals_big_tech_alum_private,
       big_tech_alum_public AS computed_signals_big_tech_alum_public
FROM merged
