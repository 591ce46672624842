-- The shape and multiplier of each loaded level.
-- uses: level_files, accepted_cells
SELECT level, count(line_id) AS row_count, width AS column_count, data_type AS multiplier_type,
       count(line_id) - count(text) AS null_multipliers,
       min(whole) AS min_multiplier, max(whole) AS max_multiplier
FROM level_layouts JOIN level_files USING (level)
LEFT JOIN accepted_cells USING (level, column_name, data_type)
WHERE is_loaded AND column_name = 'multiplier' GROUP BY ALL
