-- The sectors' MPCE overall, in matched cells, and with rural rows reweighted to the urban mix.
-- uses: mart, keyed_levels
WITH traits AS (
    SELECT household,
           if(count(DISTINCT household_type) = 1, max(household_type), NULL) AS livelihood,
           if(count(DISTINCT social_group) = 1, max(social_group), NULL) AS community,
           if(count(DISTINCT education_level_code) = 1, max(education_level_code), NULL)
               AS schooling
    FROM keyed_levels WHERE level_no = 3 OR relation_to_head_code = '1' GROUP BY household
), used AS (
    SELECT state, mpce, if(sector = 1, final_weight, NULL) AS rural,
           if(sector = 2, final_weight, NULL) AS urban,
           sum(urban) OVER cell / sum(rural) OVER cell AS factor,
           factor IS NOT NULL AND livelihood || community || schooling IS NOT NULL AS is_matched
    FROM mart LEFT JOIN traits USING (household) WHERE sector IN (1, 2) AND final_weight > 0
    WINDOW cell AS (PARTITION BY state, livelihood, community, schooling)
)
SELECT state, sum(mpce * rural) / sum(rural) AS rural_mpce,
       sum(mpce * urban) / sum(urban) AS urban_mpce,
       100 * sum(is_matched::INT * rural) / sum(rural) AS rural_matched_pct,
       100 * sum(is_matched::INT * urban) / sum(urban) AS urban_matched_pct,
       sum(mpce * rural) FILTER (is_matched) / sum(rural) FILTER (is_matched) AS matched_rural_mpce,
       sum(mpce * urban) FILTER (is_matched) / sum(urban) FILTER (is_matched) AS matched_urban_mpce,
       sum(mpce * rural * factor) FILTER (is_matched) / sum(urban) FILTER (is_matched)
           AS adjusted_rural_mpce
FROM used GROUP BY ROLLUP (state) HAVING count(*) > 0
