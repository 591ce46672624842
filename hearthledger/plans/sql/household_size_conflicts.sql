-- Households whose three recorded sizes disagree.
-- uses: keyed_levels
SELECT unnest(household), roster_size, profile_size, visit_size
FROM (SELECT household, nullif(count(DISTINCT person_srl_no), 0) AS roster_size,
             avg(hh_size_for_fdq) AS profile_size,
             avg(household_size) FILTER (questionnaire_no = 'F') AS visit_size
      FROM keyed_levels WHERE level_no IN (2, 3, 15) GROUP BY household)
WHERE roster_size <> profile_size OR roster_size <> visit_size OR profile_size <> visit_size
