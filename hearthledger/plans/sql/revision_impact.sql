-- Moves between the quintiles of the mart and of its full rebuild from the revised spend lines.
-- uses: mart_households, revised_mart_households
SELECT sector, earlier.mpce_quintile AS quintile_before, later.mpce_quintile AS quintile_after,
       sum(listings)::BIGINT AS households, sum(multipliers / 100) AS households_represented,
       sum((later.mpce - earlier.mpce) * multipliers) / nullif(sum(multipliers), 0)
           AS mean_mpce_change
FROM mart_households earlier
FULL JOIN revised_mart_households later USING (household, sector, listings, multipliers)
GROUP BY ALL
