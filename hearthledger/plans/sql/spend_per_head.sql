-- Every mart row under every category, with its outlier-scaled spend per head.
-- uses: mart, category_names, category_sums
SELECT sector, panel, mpce_quintile, category, final_weight,
       coalesce(category_spend, 0) * winsor_scale_factor / household_size AS per_head
FROM (FROM mart, category_names) LEFT JOIN category_sums USING (household, category)
