-- Monthly spend per household and questionnaire code.
-- uses: spend_lines
SELECT unnest(household), questionnaire_no, count(*) AS spend_lines,
       coalesce(sum(monthly_value), 0) AS monthly_spend
FROM spend_lines GROUP BY household, questionnaire_no
