-- Spend lines above the fence of their sector and item.
-- uses: spend_lines
WITH fences AS (
    SELECT sector, item_code, quantile_cont(value_in_rs, 0.25) AS q1,
           quantile_cont(value_in_rs, 0.75) AS q3, q3 * pow(q3 / q1, 3) AS upper_fence
    FROM level14_spend WHERE value_in_rs > 0 GROUP BY sector, item_code HAVING count(*) >= 20
)
SELECT unnest(household), item_code, value_in_rs, upper_fence
FROM spend_lines JOIN fences USING (sector, item_code) WHERE value_in_rs > upper_fence
