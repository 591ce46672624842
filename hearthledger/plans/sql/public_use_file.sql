-- The households without their key. Those in classes of under five lose further traits, in turn.
-- uses: mart, keyed_levels
WITH RECURSIVE answers AS (
    SELECT household,
           if(count(DISTINCT household_type) = 1, max(household_type), NULL) AS household_type,
           if(count(DISTINCT social_group) = 1, max(social_group), NULL) AS social_group,
           if(count(DISTINCT religion) = 1, max(religion), NULL) AS religion
    FROM keyed_levels WHERE level_no = 3 GROUP BY household
), described AS (
    SELECT household, sector, state, nss_region, district,
           ['1-2', '3-4', '5-6', '7+'][least(ceil(household_size / 2), 4)::INT] AS size_band,
           ceil(household_size)::BIGINT AS members, household_type, social_group, religion,
           sum(final_weight) AS final_weight, mpce, mpce_quintile
    FROM mart LEFT JOIN answers USING (household) GROUP BY ALL
), tried AS (
    SELECT * EXCLUDE (household), -1 AS withheld_steps, false AS settled FROM described
    UNION ALL
    SELECT * REPLACE (withheld_steps = 7 OR count(*) OVER (
        PARTITION BY sector, state, nss_region, district, size_band, members, household_type,
                     social_group, religion) >= 5 AS settled)
    FROM (SELECT * REPLACE (withheld_steps + 1 AS withheld_steps,
                            if(withheld_steps = 0, NULL, district) AS district,
                            if(withheld_steps = 1, NULL, members) AS members,
                            if(withheld_steps = 2, NULL, nss_region) AS nss_region,
                            if(withheld_steps = 3, NULL, religion) AS religion,
                            if(withheld_steps = 4, NULL, household_type) AS household_type,
                            if(withheld_steps = 4, NULL, social_group) AS social_group,
                            if(withheld_steps = 5, NULL, state) AS state,
                            if(withheld_steps = 6, NULL, size_band) AS size_band,
                            if(withheld_steps = 6, NULL, sector) AS sector)
          FROM tried WHERE NOT settled)
)
SELECT * EXCLUDE (settled) REPLACE (
    coalesce(sum(final_weight) OVER pool, 0) / count(*) OVER pool AS final_weight)
FROM tried WHERE settled WINDOW pool AS (PARTITION BY sector, state, mpce_quintile)
