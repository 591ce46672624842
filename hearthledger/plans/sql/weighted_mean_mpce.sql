-- Each sector's weighted mean of uncapped MPCE.
-- uses: master
SELECT sector, count(*) AS households,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
FROM master GROUP BY sector
