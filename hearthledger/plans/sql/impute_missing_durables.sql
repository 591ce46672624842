-- Nearest-donor imputation by brute force.
-- uses: master, spend_lines
WITH known AS (
    SELECT DISTINCT household, sector, state, e1 / household_size AS food, e3 / p3 AS durables, mpce
    FROM master
), visited AS (
    SELECT household FROM spend_lines WHERE questionnaire_no = 'D' AND value_in_rs IS NOT NULL
), nearest AS (
    SELECT recipient.household, recipient.mpce, donor.durables,
           abs(recipient.food - donor.food) AS distance
    FROM (FROM known ANTI JOIN visited USING (household)) recipient
    LEFT JOIN (FROM known SEMI JOIN visited USING (household)) donor USING (sector, state)
    QUALIFY distance IS NULL
         OR distance <= min(distance) OVER (PARTITION BY recipient.household) + 1e-6
)
SELECT unnest(household), count(durables) AS nearest_donors, avg(durables) AS durables_per_head,
       mpce, mpce + coalesce(avg(durables), 0) AS imputed_mpce
FROM nearest GROUP BY household, mpce
