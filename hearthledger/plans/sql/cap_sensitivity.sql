-- Weighted means under six caps.
-- uses: master, benchmarks
WITH caps AS (
    SELECT sector, unnest([90, 93, 95, 97, 99, 100]) AS cap_percent,
           unnest(quantile_cont(mpce, [0.90, 0.93, 0.95, 0.97, 0.99, 1.00])) AS cap
    FROM master GROUP BY sector
)
SELECT sector, cap_percent, cap,
       sum(least(mpce, cap) * final_weight) / nullif(sum(final_weight), 0) AS estimate, benchmark
FROM master JOIN caps USING (sector) JOIN benchmarks USING (sector)
GROUP BY ALL
