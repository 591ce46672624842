-- The non-blank lines of the loaded levels, split into fields.
-- uses: level_files
SELECT line_id, level, line_text,
       regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS fields,
       array_to_string(fields, ',') = line_text AND len(fields) = width AS has_shape
FROM survey_lines JOIN level_files USING (file_id)
WHERE is_loaded AND replace(line_text, ' ', '') <> ''
