-- Weighted MPCE under five treatments of the recall periods.
-- uses: master, spend_lines
WITH converted AS (
    SELECT household, questionnaire_no,
           unnest(['standard', 'no_conversion', 'sections_only', 'days_30_of_365', 'weekly_scaled'])
               AS recall_rule,
           unnest([monthly_value,
                   value_in_rs,
                   if(section_major IN (13, 14), value_in_rs / 12, value_in_rs),
                   if(is_annual, value_in_rs * 30 / 365, value_in_rs),
                   if(NOT is_annual AND section_major = 12, value_in_rs * 30 / 7, monthly_value)])
               AS amount
    FROM spend_lines
), spends AS (
    SELECT household, recall_rule,
           coalesce(sum(amount) FILTER (questionnaire_no = 'F'), 0) AS food,
           coalesce(sum(amount) FILTER (questionnaire_no = 'C'), 0) AS consumables,
           coalesce(sum(amount) FILTER (questionnaire_no = 'D'), 0) AS durables
    FROM converted GROUP BY ALL
), means AS (
    SELECT sector, recall_rule,
           sum((food / household_size + consumables / p2 + durables / p3) * final_weight)
               / nullif(sum(final_weight), 0) AS weighted_mpce
    FROM master JOIN spends USING (household) GROUP BY ALL
)
SELECT means.*, means.weighted_mpce / nullif(standard.weighted_mpce, 0) AS ratio_to_standard
FROM means JOIN means standard USING (sector) WHERE standard.recall_rule = 'standard'
