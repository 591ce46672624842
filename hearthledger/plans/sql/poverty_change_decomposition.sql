-- The causes of the change in poverty. In a scenario's number, 1 stands for the later wave's mean,
-- 2 for its shape and 4 for its prices.
-- uses: wave_persons, poverty_by_state, food_inflation_between_rounds
WITH persons AS (
    SELECT * REPLACE (ifnull(state, -1) AS state) FROM wave_persons
), means AS (
    SELECT sector, state, is_later, sum(mpce * heads) / sum(heads) AS mean
    FROM persons GROUP BY sector, state, is_later
), lines AS (
    SELECT sector, unnest([0, 4]) AS prices,
           poverty_line * unnest([1, ifnull(fisher, 1)]) AS poverty_line
    FROM (FROM poverty_by_state WHERE state IS NULL)
    LEFT JOIN (FROM food_inflation_between_rounds WHERE state IS NULL) USING (sector)
), gaps AS (
    SELECT sector, state, heads, target.is_later::INT + 2 * own.is_later::INT + prices AS scenario,
           greatest(1 - mpce * (target.mean / own.mean) / poverty_line, 0) AS gap,
           unnest([0, 1, 2]) AS aversion
    FROM persons JOIN means own USING (sector, state, is_later)
    JOIN means target USING (sector, state) JOIN lines USING (sector)
), scenarios AS (
    SELECT sector, state, aversion, map(list(scenario), list(poverty)) AS p
    FROM (SELECT sector, state, aversion, scenario,
                 sum(if(gap > 0, heads * gap ** aversion, 0)) / sum(heads) AS poverty
          FROM gaps GROUP BY ALL)
    GROUP BY sector, state, aversion HAVING count(*) = 8
)
SELECT sector, nullif(state, -1) AS state,
       ['headcount_ratio', 'poverty_gap', 'squared_gap'][aversion + 1] AS measure,
       p[0] AS earlier_poverty, p[7] AS later_poverty,
       (p[1] - p[0] + p[7] - p[6]) / 3 + (p[3] - p[2] + p[5] - p[4]) / 6 AS growth_effect,
       (p[2] - p[0] + p[7] - p[5]) / 3 + (p[3] - p[1] + p[6] - p[4]) / 6 AS redistribution_effect,
       (p[4] - p[0] + p[7] - p[3]) / 3 + (p[5] - p[1] + p[6] - p[2]) / 6 AS price_effect
FROM scenarios
