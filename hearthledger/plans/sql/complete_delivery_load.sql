-- A profile of every column of the levels that load once files are named.
-- uses: named_files
WITH survey_files AS (
    SELECT file_id, 'level' || level || '.csv' AS file_name, header_text FROM named_files
)
SELECT level, file_name, coalesce(rejects, 0) AS rejected_lines, profile.* EXCLUDE (level)
FROM (${level_parquet_cache}) profile JOIN named_files USING (level)
LEFT JOIN (SELECT level, count(*) AS rejects FROM (${level_line_quarantine}) GROUP BY level)
    USING (level)
