-- Each sector's weighted MPCE in every vintage, under that vintage's own cap.
-- uses: vintage_masters, vintage_days
WITH caps AS (
    SELECT vintage, sector,
           if(sector = 2, quantile_cont(mpce, 0.90), quantile_cont(mpce, 0.99)) AS cap
    FROM vintage_masters GROUP BY vintage, sector),
figures AS (
    SELECT vintage, as_of, sector, count(*) AS households,
           count(*) FILTER (revised) AS revised_households, cap,
           sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS uncapped_mpce,
           sum(least(mpce, cap) * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
    FROM vintage_masters JOIN caps USING (vintage, sector) GROUP BY vintage, as_of, sector, cap)
SELECT own.*, 100 * (own.weighted_mpce / nullif(previous.weighted_mpce, 0) - 1) AS change_pct,
       100 * (own.weighted_mpce / nullif(latest.weighted_mpce, 0) - 1) AS gap_to_latest_pct
FROM figures own
LEFT JOIN figures previous ON previous.sector = own.sector AND previous.vintage = own.vintage - 1
LEFT JOIN (SELECT * FROM figures WHERE vintage = (SELECT max(vintage) FROM vintage_days)) latest
    ON latest.sector = own.sector
