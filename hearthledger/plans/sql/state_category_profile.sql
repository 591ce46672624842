-- Each state's shares against its sector's.
-- uses: household_category_mart, category_names
WITH totals AS (
    SELECT sector, state, names.category,
           coalesce(sum(category_spend * winsor_scale_factor * final_weight)
                    FILTER (m.category = names.category), 0) AS amount
    FROM household_category_mart m, category_names names GROUP BY sector, state, names.category
)
SELECT sector, state, coalesce(state_name, state::VARCHAR) AS state_name, category,
       100 * amount / nullif(sum(amount) OVER (PARTITION BY sector, state), 0) AS state_share,
       100 * sum(amount) OVER (PARTITION BY sector, category)
           / nullif(sum(amount) OVER (PARTITION BY sector), 0) AS national_share,
       100 * state_share / nullif(national_share, 0) AS share_index
FROM totals LEFT JOIN state_names USING (state)
