-- Spend and size per visit of every household that has either.
-- uses: spend_lines, keyed_visits
SELECT *, e1 + e2 / nullif(p2, 0) * p1 + e3 / nullif(p3, 0) * p1 AS total_monthly_expenditure
FROM (SELECT household,
             coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'F'), 0) AS e1,
             coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'C'), 0) AS e2,
             coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'D'), 0) AS e3
      FROM spend_lines GROUP BY household)
FULL JOIN (SELECT household,
                  avg(household_size) FILTER (questionnaire_no = 'F') AS p1,
                  avg(household_size) FILTER (questionnaire_no = 'C') AS p2,
                  avg(household_size) FILTER (questionnaire_no = 'D') AS p3
           FROM keyed_visits GROUP BY household) USING (household)
