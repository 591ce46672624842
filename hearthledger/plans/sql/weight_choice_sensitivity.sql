-- Mean MPCE under the listed weight and each visit's.
-- uses: master, keyed_visits
WITH visit_weights AS (
    SELECT household, avg(multiplier / 100) FILTER (questionnaire_no = 'F') AS food,
           avg(multiplier / 100) FILTER (questionnaire_no = 'C') AS consumables,
           avg(multiplier / 100) FILTER (questionnaire_no = 'D') AS durables
    FROM keyed_visits GROUP BY household
)
SELECT sector, weight_source, count(w) AS households,
       sum(mpce * w) / nullif(sum(w), 0) AS household_mean,
       sum(mpce * w * household_size) / nullif(sum(w * household_size), 0) AS person_mean
FROM (SELECT *, unnest(['level1', 'F', 'C', 'D']) AS weight_source,
             unnest([final_weight, food, consumables, durables]) AS w
      FROM master JOIN visit_weights USING (household))
GROUP BY ALL
