-- Weighted mean and median of capped MPCE per sector.
-- uses: capped
SELECT sector, sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce,
       median(mpce) AS median_mpce
FROM capped GROUP BY sector
