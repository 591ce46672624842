-- Every listed household with the sizes of its visits, and whether or why it gets no MPCE.
-- uses: keyed_households, visit_totals
SELECT unnest(household), multiplier / 100 AS final_weight, p1, p2, p3,
       CASE WHEN e1 IS NULL THEN 'no_spend'
            WHEN p1 IS NULL THEN 'no_food_size'
            WHEN p2 IS NULL OR p3 IS NULL THEN 'no_other_size'
            WHEN p2 = 0 OR p3 = 0 THEN 'zero_other_size'
            WHEN p1 <= 0 THEN 'food_size_not_positive'
            ELSE 'kept' END AS outcome
FROM keyed_households LEFT JOIN visit_totals USING (household)
