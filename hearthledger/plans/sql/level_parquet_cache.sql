-- A profile of every column of the loaded levels.
-- uses: level_files, accepted_cells
SELECT level, column_no, column_name, data_type, count(text) AS filled_count,
       count(line_id) - count(text) AS null_count, sum(coalesce(number, length(text))) AS value_sum
FROM level_layouts JOIN level_files USING (level)
LEFT JOIN accepted_cells USING (level, column_no, column_name, data_type)
WHERE is_loaded GROUP BY ALL
