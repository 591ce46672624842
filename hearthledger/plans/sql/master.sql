-- Every complete listed household with uncapped MPCE.
-- uses: keyed_households, visit_totals
SELECT household, unnest(household), multiplier, e2, e3, e1, p2, p3, p1 AS household_size,
       total_monthly_expenditure, multiplier / 100 AS final_weight,
       total_monthly_expenditure / p1 AS mpce
FROM keyed_households JOIN visit_totals USING (household)
WHERE total_monthly_expenditure IS NOT NULL AND p1 > 0
