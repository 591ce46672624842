-- Rural and urban weighted MPCE per quintile.
-- uses: mart
SELECT mpce_quintile, 'Q' || mpce_quintile AS quintile_label,
       max(mean) FILTER (sector = 1) AS rural_mpce, max(mean) FILTER (sector = 2) AS urban_mpce,
       urban_mpce - rural_mpce AS gap
FROM (SELECT sector, mpce_quintile, sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS mean
      FROM mart WHERE sector IN (1, 2) GROUP BY ALL)
GROUP BY mpce_quintile
