-- People by sector, quintile, gender and age band.
-- uses: weighted_mart, keyed_levels
WITH people AS (
    SELECT DISTINCT *,
           coalesce(list_sum([meals_from_school, meals_from_employer, meals_from_others,
                              meals_on_payment]), 0) AS away
    FROM keyed_levels WHERE level_no = 2
)
SELECT m.sector, mpce_quintile, gender,
       CASE WHEN age_in_years BETWEEN 0 AND 14 THEN '0-14'
            WHEN age_in_years BETWEEN 15 AND 29 THEN '15-29'
            WHEN age_in_years BETWEEN 30 AND 59 THEN '30-59'
            WHEN age_in_years BETWEEN 60 AND 120 THEN '60+' ELSE 'unknown' END AS age_band,
       count(*) AS persons, sum(final_weight) AS persons_represented,
       sum(coalesce(years_of_education, 0) * final_weight) / sum(final_weight) AS mean_school_years,
       100 * sum(if(used_internet = '1', final_weight, 0))
           / sum(final_weight) FILTER (used_internet IN ('1', '2')) AS internet_pct,
       100 * sum(away * final_weight)
           / nullif(sum((away + coalesce(meals_at_home, 0)) * final_weight), 0) AS meals_away_pct
FROM weighted_mart m JOIN people USING (household) GROUP BY ALL
