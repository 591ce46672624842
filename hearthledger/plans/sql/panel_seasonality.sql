-- Spend per head by sector, panel and category, against the whole year.
-- uses: spend_per_head
WITH whole_year AS (
    SELECT sector, category, sum(per_head * final_weight) / nullif(sum(final_weight), 0) AS usual
    FROM spend_per_head GROUP BY ALL
)
SELECT sector, panel, category, count(*) AS households,
       sum(per_head * final_weight) / nullif(sum(final_weight), 0) AS spend_per_head,
       sum(100 * per_head * final_weight) / nullif(sum(final_weight) * usual, 0) AS seasonal_index
FROM spend_per_head JOIN whole_year USING (sector, category)
GROUP BY sector, panel, category, usual
