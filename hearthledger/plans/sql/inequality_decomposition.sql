-- The Theil index between and within nested areas, from each household's area mean.
-- uses: master
WITH placed AS (
    SELECT *, sum(heads * mpce) OVER nation / sum(heads) OVER nation AS national_mean,
           sum(heads * mpce) OVER own_area / sum(heads) OVER own_area AS area_mean,
           heads * mpce / sum(heads * mpce) OVER nation AS share
    FROM (SELECT mpce, final_weight * household_size AS heads,
                 unnest(['sector', 'state', 'district', 'fsu_serial_no']) AS area_level,
                 unnest([[sector], [sector, state], [sector, state, district],
                         [sector, state, district, fsu_serial_no]]) AS area
          FROM master WHERE final_weight > 0 AND mpce > 0)
    WINDOW nation AS (PARTITION BY area_level), own_area AS (PARTITION BY area_level, area)
)
SELECT area_level, count(DISTINCT area) AS areas, sum(share * ln(mpce / national_mean)) AS theil,
       sum(share * ln(area_mean / national_mean)) AS between_areas,
       sum(share * ln(mpce / area_mean)) AS within_areas,
       if(min(mpce) = max(mpce), NULL, 100 * between_areas / theil) AS between_pct
FROM placed GROUP BY area_level
