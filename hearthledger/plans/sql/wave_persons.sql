-- The persons by state of the typed survey, and of the raw one once its files are named.
-- uses: named_files, persons_by_state
WITH survey_files AS (
    SELECT file_id, 'level' || level || '.csv' AS file_name, header_text FROM named_files
)
SELECT *, false AS is_later FROM persons_by_state
UNION ALL
SELECT *, true FROM (${delivered_persons})
