-- The delivered files with their level, status and line count.
WITH named AS (
    SELECT file_id, file_name, regexp_matches(file_name, '\.([cC][sS][vV]|[tT][xX][tT])$')
               AS is_text,
           if(is_text, nullif(regexp_extract(file_name, '(?i)level[[:space:]_-]*0?([0-9]{1,2})',
           1), ''),
              NULL)::INT AS level
    FROM survey_files
)
SELECT file_id, file_name, level,
       CASE WHEN NOT is_text THEN 'ignored'
            WHEN level IS NULL THEN 'unmatched'
            WHEN level NOT BETWEEN 1 AND 15 THEN 'out_of_range'
            WHEN row_number() OVER (PARTITION BY level ORDER BY file_name) = 1 THEN 'chosen'
            ELSE 'repeat' END AS status,
       (SELECT count(*) FROM survey_lines WHERE survey_lines.file_id = named.file_id) AS line_count
FROM named
