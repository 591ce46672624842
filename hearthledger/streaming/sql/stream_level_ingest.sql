-- What is stored for each loaded level once all lines have arrived.
-- uses: extract_all_levels, accepted_cells
SELECT level, row_count, rejected_lines, count(DISTINCT household) AS households,
       coalesce(sum(multiplier), 0)::BIGINT AS multiplier_sum
FROM extract_all_levels
LEFT JOIN (SELECT level, list(whole ORDER BY column_no) FILTER (column_no BETWEEN 3 AND 16)
                      AS household,
                  max(whole) FILTER (column_name = 'multiplier') AS multiplier
           FROM accepted_cells GROUP BY level, line_id) USING (level)
WHERE status = 'loaded' GROUP BY ALL
