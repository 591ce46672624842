-- The sample's spend per category.
-- uses: household_category_mart
SELECT *, row_number() OVER (ORDER BY total_spend DESC, category)::INT AS spend_order
FROM (SELECT category, sum(category_spend) AS total_spend,
             total_spend / count(*) AS average_spend_per_household
      FROM household_category_mart GROUP BY category)
