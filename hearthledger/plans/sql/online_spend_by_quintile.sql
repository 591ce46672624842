-- Online buyers and their share of spending.
-- uses: weighted_mart, keyed_visits
WITH online AS (
    SELECT household, sum(coalesce(at_visit, 0)) AS amount
    FROM (SELECT household, avg(online_spend_rs) AS at_visit FROM keyed_visits
          WHERE questionnaire_no IN ('F', 'C', 'D') GROUP BY household, questionnaire_no)
    GROUP BY household
)
SELECT sector, mpce_quintile, count(*) AS households,
       100 * sum(if(amount > 0, final_weight, 0)) / sum(final_weight) AS online_buyer_pct,
       sum(amount * final_weight) / sum(final_weight) AS mean_online_spend,
       100 * sum(amount * final_weight) / nullif(sum(total_monthly_expenditure * final_weight), 0)
           AS online_share
FROM weighted_mart JOIN online USING (household) GROUP BY ALL
