-- MPCE by six traits of the household and its head.
-- uses: mart, keyed_levels
WITH answers AS (
    SELECT household,
           unnest(['household_type', 'social_group', 'ration_card_type', 'cooking_energy', 'gender',
                   'education_level_code']) AS trait,
           unnest([household_type, social_group, ration_card_type, cooking_energy, gender,
                   education_level_code]) AS code
    FROM keyed_levels WHERE level_no IN (1, 3) OR relation_to_head_code = '1'
), traits AS (
    SELECT household, trait, if(count(DISTINCT code) = 1, max(code), NULL) AS trait_code
    FROM answers GROUP BY ALL
)
SELECT sector, trait, trait_code, count(*) AS households,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce,
       100 * sum(if(mpce_quintile = 1, 1, 0) * final_weight) / nullif(sum(final_weight), 0)
           AS poorest_pct,
       100 * sum(if(mpce_quintile = 5, 1, 0) * final_weight) / nullif(sum(final_weight), 0)
           AS richest_pct
FROM mart JOIN traits USING (household) GROUP BY ALL
