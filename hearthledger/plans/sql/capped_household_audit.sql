-- Each sector's cap and the households above it, with an overall row.
-- uses: master, sector_caps
SELECT sector, cap_percentile, cap, count(*) AS households,
       count(*) FILTER (is_capped) AS capped_households,
       100 * capped_households / nullif(households, 0) AS capped_pct
FROM (SELECT *, mpce > cap AS is_capped FROM master JOIN sector_caps USING (sector))
GROUP BY GROUPING SETS ((sector, cap_percentile, cap), ())
