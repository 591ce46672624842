-- Row counts around the join of expenditure to the household list, and its repeated keys.
-- uses: keyed_households, visit_totals
WITH per_key AS (
    SELECT household, fsu_serial_no, second_stage_stratum_no, sample_hhld_no,
           count(*) AS listings, count(DISTINCT [multiplier]) AS multipliers
    FROM keyed_households GROUP BY ALL
)
SELECT (SELECT count(*) FROM keyed_households) AS rows_before,
       (SELECT count(*) FROM keyed_households LEFT JOIN visit_totals USING (household))
                   AS rows_after,
       (SELECT count(*) FROM keyed_households ANTI JOIN visit_totals USING (household))
           AS unmatched_rows,
       count(*) AS distinct_households,
       count(*) FILTER (listings > 1) AS repeated_keys,
       count(*) FILTER (multipliers > 1) AS conflicting_keys,
       (SELECT count(*) FROM (SELECT 1 FROM per_key
                              GROUP BY fsu_serial_no, second_stage_stratum_no, sample_hhld_no
                              HAVING count(*) > 1)) AS ambiguous_short_keys
FROM per_key
