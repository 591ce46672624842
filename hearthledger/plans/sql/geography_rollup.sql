-- MPCE from the nation down to districts, by sector and pooled.
-- uses: mart
SELECT CASE grouping(state, nss_region, district)
            WHEN 0 THEN 'district' WHEN 1 THEN 'region' WHEN 3 THEN 'state' ELSE 'nation'
       END AS area_type,
       sector, state, nss_region, district, count(*) AS households,
       count(DISTINCT fsu_serial_no) AS fsus,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce,
       median(mpce) AS median_mpce
FROM mart GROUP BY ROLLUP (sector), ROLLUP (state, nss_region, district) HAVING count(*) > 0
