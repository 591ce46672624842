-- Each household's rows and MPCE once all records have arrived.
-- uses: spend_lines, keyed_visits, visit_totals
SELECT unnest(household), coalesce(lines, 0) AS spend_rows, coalesce(visits, 0) AS visit_rows,
       total_monthly_expenditure IS NOT NULL AND p1 > 0 AS is_complete,
       if(is_complete, total_monthly_expenditure / p1, NULL) AS mpce
FROM visit_totals
LEFT JOIN (SELECT household, count(*) AS lines FROM spend_lines GROUP BY ALL) USING (household)
LEFT JOIN (SELECT household, count(*) AS visits FROM keyed_visits GROUP BY ALL) USING (household)
