-- The master rebuilt from the lines of every vintage, and whether those differ from the last one's.
-- uses: vintage_lines, visit_totals, keyed_households
WITH spend AS (
    SELECT vintage, as_of, household,
           coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'F'), 0) AS food,
           coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'C'), 0) AS consumables,
           coalesce(fsum(monthly_value) FILTER (questionnaire_no = 'D'), 0) AS durables,
           list(revision_id ORDER BY revision_id) AS versions
    FROM vintage_lines GROUP BY ALL),
compared AS (
    SELECT *, vintage > 0 AND versions IS DISTINCT FROM first_value(versions) OVER (
        PARTITION BY household ORDER BY vintage RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS revised
    FROM spend)
SELECT vintage, as_of, sector, revised, multiplier / 100 AS final_weight,
       (food + consumables / p2 * p1 + durables / p3 * p1) / p1 AS mpce
FROM compared JOIN visit_totals USING (household) JOIN keyed_households USING (household)
WHERE p1 > 0 AND p2 <> 0 AND p3 <> 0
