-- The file of each level when the caller names those of levels 7 and 10.
-- uses: level_file_manifest
SELECT level, file_id, file_name, header_text
FROM (SELECT level, file_name FROM level_file_manifest
      WHERE status = 'chosen' AND level NOT IN (7, 10)
      UNION ALL VALUES (7, 'level_07_fixed.csv'), (10, 'spend_lvl_10.csv'))
JOIN survey_files USING (file_name)
