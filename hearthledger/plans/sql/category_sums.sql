-- Monthly spend per household key and category.
-- uses: spend_lines
SELECT household, category, coalesce(sum(monthly_value), 0) AS category_spend
FROM spend_lines WHERE category IS NOT NULL GROUP BY household, category
