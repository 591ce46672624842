-- Consumption per level, household and item of the raw delivery.
-- uses: accepted_rows, delivered_mart, level_files
WITH level01_households AS (
    SELECT * FROM accepted_rows WHERE level_no IN (5, 6, 8, 9, 10, 12, 13)
), lines AS (
    SELECT *, if(level_no >= 12 OR item_code // 10 IN (40, 41, 89), 12, 1) AS months
    FROM (${keyed_households})
), items AS (
    SELECT household, level_no AS level, item_code, count(*) AS item_lines,
           sum(coalesce(texts['total_consumption_value_rs'], texts['value_rs'],
                        texts['total_expenditure_rs'])::DOUBLE / months) AS monthly_value,
           sum(texts['home_produce_value_rs']::DOUBLE / months) AS monthly_home_value,
           sum(list_sum([texts['total_consumption_quantity'], texts['quantity'],
                         texts['first_hand_purchase_number'],
                         texts['second_hand_purchase_number']]::DOUBLE[])) AS recorded_quantity
    FROM lines GROUP BY household, level_no, item_code
)
SELECT unnest(household), * EXCLUDE (household)
FROM items
LEFT JOIN (SELECT household, mpce_quintile, winsor_scale_factor, sum(final_weight) AS final_weight
           FROM delivered_mart GROUP BY ALL) USING (household)
WHERE (SELECT count(*) FROM level_files WHERE is_loaded AND level IN (1, 14, 15)) = 3
