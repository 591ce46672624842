-- Poverty below 60% of each sector's median person.
-- uses: persons_by_state
WITH lines AS (
    SELECT sector, 0.6::DOUBLE * min(mpce) AS poverty_line
    FROM (SELECT * FROM persons_by_state WHERE state IS NULL
          QUALIFY 2 * sum(heads) OVER (PARTITION BY sector ORDER BY mpce)
                  >= sum(heads) OVER (PARTITION BY sector))
    GROUP BY sector
)
SELECT sector, state, poverty_line, sum(heads) / 100 AS persons,
       sum(if(mpce < poverty_line, heads, 0)) / sum(heads) AS headcount_ratio,
       sum(heads * greatest(1 - mpce / poverty_line, 0)) / sum(heads) AS poverty_gap,
       sum(heads * greatest(1 - mpce / poverty_line, 0) ** 2) / sum(heads) AS squared_gap
FROM persons_by_state JOIN lines USING (sector) GROUP BY sector, state, poverty_line
