-- Monthly spend per household and category.
-- uses: category_sums
SELECT unnest(household), category, category_spend FROM category_sums
