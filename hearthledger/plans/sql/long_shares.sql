-- One share per sector, quintile and category.
-- uses: household_category_mart, category_names
SELECT sector, mpce_quintile, names.category,
       100 * sum(if(m.category = names.category,
       category_spend * winsor_scale_factor * final_weight, 0))
           / nullif(sum(category_spend * winsor_scale_factor * final_weight), 0) AS share
FROM household_category_mart m, category_names names
GROUP BY ALL
