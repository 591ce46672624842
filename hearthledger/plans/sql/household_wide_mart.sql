-- The mart with each household's profile, members, food and durables.
-- uses: mart, keyed_levels
WITH levels AS (SELECT DISTINCT * FROM keyed_levels),
profiles AS (
    SELECT household,
           if(count(DISTINCT COLUMNS(* EXCLUDE (household))) = 1,
              any_value(COLUMNS(* EXCLUDE (household))), NULL)
    FROM (SELECT household, hh_size_for_fdq, economically_active, occupation_code, industry_code,
                 main_income_activity, self_employment_branch, regular_wage_branch,
                 casual_labour_branch, household_type, religion, social_group, owns_land,
                 type_of_land_owned, land_area_acres, has_dwelling, type_of_dwelling_unit,
                 wall_material, roof_material, floor_material, cooking_energy, lighting_energy,
                 drinking_water_source, water_trip_minutes, latrine_access, latrine_type,
                 ration_card_type, local_rent_known, welfare_benefit, any_child_death, child_deaths
          FROM levels WHERE level_no = 3)
    GROUP BY household
), members AS (
    SELECT household, count(*) AS members, count(*) FILTER (age < 15) AS children,
           if(count(DISTINCT age) FILTER (head) = 1, max(age) FILTER (head), NULL) AS head_age,
           if(count(DISTINCT gender) FILTER (head) = 1, max(gender) FILTER (head), NULL)
               AS head_gender
    FROM (SELECT *, if(age_in_years BETWEEN 0 AND 120, age_in_years, NULL) AS age,
                 relation_to_head_code = '1' AS head
          FROM levels WHERE level_no = 2)
    GROUP BY household
), food AS (
    SELECT household, count(DISTINCT item_code) AS food_items,
           coalesce(sum(total_consumption_value_rs), 0) AS food_value,
           coalesce(sum(home_produce_value_rs), 0) AS home_produce_value
    FROM levels WHERE level_no = 5 GROUP BY household
), durables AS (
    SELECT household, count(DISTINCT item_code) AS durable_items,
           coalesce(sum(total_expenditure_rs), 0) AS durable_value
    FROM levels WHERE level_no = 13 GROUP BY household
)
SELECT * EXCLUDE (household)
FROM (SELECT household, unnest(household), final_weight, mpce, mpce_quintile FROM mart)
LEFT JOIN profiles USING (household) LEFT JOIN members USING (household)
LEFT JOIN food USING (household) LEFT JOIN durables USING (household)
