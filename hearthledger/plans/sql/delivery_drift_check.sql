-- The drift of the delivery once files are named.
-- uses: named_files
WITH survey_files AS (
    SELECT file_id, 'level' || level || '.csv' AS file_name, header_text FROM named_files
)
SELECT * FROM (${column_distances})
