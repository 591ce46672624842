-- One row per sector, quintile and category, with a figure from each mart.
-- uses: mart, household_category_mart, long_shares
SELECT sector, mpce_quintile, category, households, weighted_mpce,
       coalesce(category_rows, 0) AS category_rows, share
FROM (SELECT sector, mpce_quintile, count(*) AS households,
             sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
      FROM mart GROUP BY ALL)
LEFT JOIN long_shares USING (sector, mpce_quintile)
LEFT JOIN (SELECT sector, mpce_quintile, category, count(*) AS category_rows
           FROM household_category_mart GROUP BY ALL) USING (sector, mpce_quintile, category)
