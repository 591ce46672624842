-- The household mart as it is built from the repaired levels.
-- uses: repaired_list, repaired_lines
WITH level01_households AS (SELECT unnest(household), multiplier FROM repaired_list),
     level14_spend AS (SELECT * FROM repaired_lines WHERE level_no = 14),
     level15_visits AS (SELECT * FROM repaired_lines WHERE level_no = 15)
SELECT * FROM (${mart})
