-- Weighted spend per panel, sector and category once all lines have arrived.
-- uses: spend_lines
SELECT panel, sector, category, count(*) AS spend_lines,
       coalesce(sum(monthly_value * multiplier / 100), 0) AS weighted_spend
FROM spend_lines GROUP BY ALL
