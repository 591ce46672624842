-- MPCE and food share of the typed survey and of the raw one.
-- uses: delivered_mart_summary, mart_summary
SELECT sector, mpce_quintile,
       max(weighted_mpce) FILTER (NOT is_later) AS earlier_mpce,
       max(weighted_mpce) FILTER (is_later) AS later_mpce,
       later_mpce / nullif(earlier_mpce, 0) AS growth_ratio,
       max(share) FILTER (NOT is_later AND category = 'Food, Beverages & Tobacco')
           AS earlier_food_share,
       max(share) FILTER (is_later AND category = 'Food, Beverages & Tobacco') AS later_food_share
FROM (SELECT *, false AS is_later FROM mart_summary
      UNION ALL SELECT *, true FROM delivered_mart_summary)
GROUP BY sector, mpce_quintile
