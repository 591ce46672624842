-- The state and shape of all fifteen levels.
-- uses: level_files, raw_lines, level_line_quarantine
SELECT level, CASE is_loaded WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'missing' END
           AS status,
       file_name, if(is_loaded, width, NULL) AS column_count,
       if(is_loaded, count(line_id) - count(reason), NULL) AS row_count,
       if(is_loaded, count(reason), NULL) AS rejected_lines
FROM (SELECT range::INT AS level FROM range(1, 16))
LEFT JOIN level_files USING (level)
LEFT JOIN raw_lines USING (level)
LEFT JOIN level_line_quarantine USING (level, line_id)
GROUP BY level, is_loaded, file_name, width
