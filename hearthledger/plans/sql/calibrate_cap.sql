-- The cap that meets each benchmark: it lies just below the first value whose own cap overshoots.
-- uses: master, benchmarks
WITH used AS (
    SELECT sector, benchmark, mpce, final_weight AS w
    FROM master JOIN benchmarks USING (sector) WHERE final_weight > 0
), curve AS (
    SELECT *, sum(w) OVER whole AS total, sum(w) OVER downward AS upper_weight,
           sum(w * mpce) OVER whole - sum(w * mpce) OVER downward AS lower_spend
    FROM used
    WINDOW whole AS (PARTITION BY sector), downward AS (PARTITION BY sector ORDER BY mpce DESC)
), solved AS (
    SELECT sector, sum(w * mpce) / sum(w) AS uncapped_mean,
           arg_min((benchmark * total - lower_spend) / upper_weight, mpce)
               FILTER (lower_spend + mpce * upper_weight > benchmark * total) AS cap
    FROM curve GROUP BY sector
)
SELECT sector, benchmark, uncapped_mean, cap,
       100 * count(*) FILTER (mpce > cap) / count(*) AS capped_pct
FROM used JOIN solved USING (sector) GROUP BY sector, benchmark, uncapped_mean, cap
