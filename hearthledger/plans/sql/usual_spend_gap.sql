-- Stated against computed spend.
-- uses: mart, keyed_visits
SELECT sector, mpce_quintile, count(*) AS households,
       sum(stated * final_weight) / sum(final_weight) AS stated_mean,
       sum(total_monthly_expenditure * final_weight) / sum(final_weight) AS computed_mean,
       median(total_monthly_expenditure / stated) AS median_ratio
FROM mart JOIN (SELECT household, avg(usual_monthly_spend_rs) AS stated FROM keyed_visits
                WHERE usual_monthly_spend_rs > 0 GROUP BY household) USING (household)
WHERE final_weight > 0 GROUP BY ALL
