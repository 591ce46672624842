-- Ten classes per sector of MPCE capped at the 99th percentile.
-- uses: master
WITH limited AS (
    SELECT sector, final_weight, least(mpce, cap) AS mpce
    FROM master JOIN (SELECT sector, quantile_cont(mpce, 0.99) AS cap FROM master GROUP BY sector)
        USING (sector)
), classes AS (
    SELECT *,
           greatest(1, ceil((rank() OVER (PARTITION BY sector ORDER BY mpce) - 1) * 10
                            / greatest(count(*) OVER (PARTITION BY sector) - 1, 1)))::INT AS decile
    FROM limited
)
SELECT sector, decile, count(*) AS households, min(mpce) AS lowest_mpce, max(mpce) AS highest_mpce,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
FROM classes GROUP BY ALL
