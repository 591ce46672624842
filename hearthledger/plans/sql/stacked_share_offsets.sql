-- The segments of the stacked share bars.
-- uses: long_shares
SELECT sector, mpce_quintile, 'Q' || mpce_quintile AS quintile_label,
       (row_number() OVER bar)::INT AS stack_order, category, share,
       sum(share) OVER bar - share AS segment_base, sum(share) OVER bar AS segment_top
FROM (SELECT * REPLACE (coalesce(share, 0) AS share) FROM long_shares)
WINDOW bar AS (PARTITION BY sector, mpce_quintile ORDER BY category)
