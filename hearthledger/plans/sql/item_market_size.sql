-- Buyers and yearly spend per item.
-- uses: weighted_mart, spend_lines
SELECT sector, mpce_quintile, item_code, count(*) AS buyers,
       sum(final_weight) AS buyers_represented,
       100 * sum(final_weight / segment_households) AS penetration_pct,
       12 * sum(spend * winsor_scale_factor * final_weight) AS annual_spend
FROM weighted_mart
JOIN (SELECT household, item_code, sum(monthly_value) AS spend FROM spend_lines GROUP BY ALL)
    USING (household)
WHERE item_code IS NOT NULL AND spend > 0 GROUP BY ALL
