-- The yearly market of each durable by kind of purchase.
-- uses: weighted_mart, keyed_levels
SELECT m.sector, mpce_quintile, item_code, count(*) AS purchase_lines,
       coalesce(sum(first_hand_purchase_value_rs * final_weight), 0) AS new_spend,
       coalesce(sum(first_hand_purchase_value_rs * final_weight)
                FILTER (whether_purchased_on_hire = '1'), 0) AS hire_spend,
       coalesce(sum(second_hand_purchase_value_rs * final_weight), 0) AS used_spend,
       coalesce(sum(repair_cost_rs * final_weight), 0) AS repair_spend
FROM weighted_mart m JOIN keyed_levels USING (household)
WHERE level_no = 13 AND item_code IS NOT NULL GROUP BY ALL
