-- Quantity per head, unit value and home-grown share per food.
-- uses: weighted_mart, keyed_levels
SELECT m.sector, mpce_quintile, item_code, count(*) AS food_lines,
       sum(total_consumption_quantity * final_weight / segment_persons) AS quantity_per_head,
       sum(total_consumption_value_rs * final_weight)
           / sum(total_consumption_quantity * final_weight)
           AS unit_value,
       100 * sum(coalesce(home_produce_value_rs, 0) * final_weight)
           / sum(total_consumption_value_rs * final_weight) AS home_produce_pct
FROM weighted_mart m JOIN keyed_levels USING (household)
WHERE level_no = 5 AND item_code IS NOT NULL
  AND total_consumption_quantity > 0 AND total_consumption_value_rs > 0
GROUP BY ALL
