-- The shares of people with any, heavy and impoverishing hospital costs.
-- uses: master, spend_lines, poverty_by_state
WITH costs AS (
    SELECT sector, state, mpce, poverty_line, final_weight * household_size AS heads,
           greatest(coalesce(spend, 0) / p2, 0) AS cost
    FROM master
    JOIN (SELECT DISTINCT sector, poverty_line FROM poverty_by_state) USING (sector)
    LEFT JOIN (SELECT household, fsum(monthly_value) AS spend FROM spend_lines
               WHERE item_code = 419 AND questionnaire_no = 'C' GROUP BY ALL) USING (household)
    WHERE final_weight > 0 AND mpce > 0
)
SELECT sector, state, sum(heads) AS persons,
       100 * sum(if(cost > 0, heads, 0)) / persons AS paying_pct,
       100 * sum(if(cost > 0.1::DOUBLE * mpce, heads, 0)) / persons AS over_10_pct,
       100 * sum(if(cost > 0.25::DOUBLE * mpce, heads, 0)) / persons AS over_25_pct,
       100 * sum(if(mpce >= poverty_line AND mpce - cost < poverty_line, heads, 0)) / persons
           AS impoverished_pct
FROM costs GROUP BY GROUPING SETS ((sector, state), (sector))
