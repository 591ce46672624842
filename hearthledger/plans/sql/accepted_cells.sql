-- Every field of the lines that fit their layout.
-- uses: raw_cells
SELECT *, if(data_type = 'string', NULL, try_cast(text AS DOUBLE)) AS number
FROM raw_cells QUALIFY count(fault) OVER (PARTITION BY line_id) = 0
