-- The category mart.
-- uses: mart, category_sums
SELECT unnest(household), category, category_spend, mpce_quintile, final_weight, winsor_scale_factor
FROM mart JOIN category_sums USING (household)
