-- Each household of the rebuilt mart, with its MPCE before the repairs.
-- uses: repaired_mart, repaired_list, mart
SELECT unnest(household), final_weight, household_size, mpce, mpce_quintile, relinked, mpce_before
FROM repaired_mart JOIN repaired_list USING (household)
LEFT JOIN (SELECT DISTINCT household, mpce AS mpce_before FROM mart) USING (household)
