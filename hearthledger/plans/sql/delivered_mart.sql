-- The household mart with the raw delivery standing in for the typed levels.
-- uses: accepted_rows
WITH level01_households AS (SELECT * FROM accepted_rows WHERE level_no = 1),
     level14_spend AS (SELECT * FROM accepted_rows WHERE level_no = 14),
     level15_visits AS (SELECT * FROM accepted_rows WHERE level_no = 15)
SELECT * FROM (${mart})
