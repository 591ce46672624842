-- The typed rows of the raw spend level.
-- uses: accepted_rows
SELECT * EXCLUDE (level_no, texts, household_size) FROM accepted_rows WHERE level_no = 14
