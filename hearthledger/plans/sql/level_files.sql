-- The chosen file of each level, and whether its header has the layout's width.
-- uses: level_file_manifest
SELECT level, file_id, file_name, width,
       coalesce(regexp_full_match(header_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                AND len(regexp_extract_all(header_text || ',', '("([^"]|"")*"|[^",]*),')) = width,
                false) AS is_loaded
FROM level_file_manifest
JOIN survey_files USING (file_id, file_name)
JOIN (SELECT level, count(*)::INT AS width FROM level_layouts GROUP BY level) USING (level)
WHERE status = 'chosen'
