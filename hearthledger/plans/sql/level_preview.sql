-- The first five accepted rows of each loaded level.
-- uses: accepted_cells
SELECT level, dense_rank() OVER (PARTITION BY level ORDER BY line_id)::INT AS row_no, column_name,
       if(data_type = 'string', text, NULL) AS text_value, number AS number_value
FROM accepted_cells QUALIFY row_no <= 5
