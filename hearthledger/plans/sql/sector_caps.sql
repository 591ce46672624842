-- The MPCE at which each sector is capped.
-- uses: master
SELECT sector,
       if(sector = 2, 0.90, 0.99)::DOUBLE AS cap_percentile,
       if(sector = 2, quantile_cont(mpce, 0.90), quantile_cont(mpce, 0.99)) AS cap
FROM master GROUP BY sector
