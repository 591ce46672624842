-- The summary of the marts under two other choices of caps, classes and sector.
-- uses: master, category_sums, category_names
WITH settings AS (
    SELECT 'urban' AS scenario, 4 AS classes, sector, quantile_cont(mpce, 0.95) AS cap
    FROM master WHERE sector = 2 GROUP BY sector
    UNION ALL
    SELECT 'national', 8, sector,
           CASE sector WHEN 1 THEN quantile_cont(mpce, 0.97) WHEN 2 THEN quantile_cont(mpce, 0.93)
                       ELSE quantile_cont(mpce, 0.99) END
    FROM master GROUP BY sector
), classified AS (
    SELECT scenario, sector, household, final_weight, least(mpce, cap) AS capped_mpce,
           if(mpce > 0, least(mpce, cap) / mpce, 1) AS factor,
           greatest(1, ceil(
               (rank() OVER (PARTITION BY scenario, sector ORDER BY least(mpce, cap)) - 1) * classes
               / greatest(count(*) OVER (PARTITION BY scenario, sector) - 1, 1)))::INT AS mpce_class
    FROM master JOIN settings USING (sector)
)
SELECT * EXCLUDE (spend),
       100 * spend / nullif(sum(spend) OVER (PARTITION BY scenario, sector, mpce_class), 0) AS share
FROM (SELECT scenario, sector, mpce_class, category, count(*) AS households,
             sum(capped_mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce,
             count(category_spend) AS category_rows,
             coalesce(sum(category_spend * factor * final_weight), 0) AS spend
      FROM (FROM classified, category_names) LEFT JOIN category_sums USING (household, category)
      GROUP BY ALL)
QUALIFY sum(category_rows) OVER (PARTITION BY scenario, sector, mpce_class) > 0
