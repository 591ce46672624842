-- The distinct rows of levels 14 and 15 once their questionnaire codes are trimmed and upper-cased.
SELECT DISTINCT * REPLACE (
    translate(trim(questionnaire_no, ' '), 'abcdefghijklmnopqrstuvwxyz',
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS questionnaire_no)
FROM (SELECT 14 AS level_no, * FROM level14_spend
      UNION ALL BY NAME SELECT 15 AS level_no, * FROM level15_visits)
