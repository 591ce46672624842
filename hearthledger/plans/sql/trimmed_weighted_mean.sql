-- Weighted means with and without each sector's top 1%.
-- uses: master
SELECT sector, sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS full_mean,
       sum(mpce * final_weight) FILTER (mpce <= cutoff)
           / nullif(sum(final_weight) FILTER (mpce <= cutoff), 0) AS trimmed_mean,
       cutoff
FROM master JOIN (SELECT sector, quantile_cont(mpce, 0.99) AS cutoff FROM master GROUP BY sector)
    USING (sector)
WHERE sector IN (1, 2) GROUP BY ALL
