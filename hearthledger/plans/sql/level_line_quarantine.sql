-- The raw lines that do not fit their layout.
-- uses: raw_lines, raw_cells
SELECT line_id, level, if(has_shape, fault, 'shape') AS reason, column_name, line_text
FROM raw_lines
LEFT JOIN (SELECT line_id, arg_min(fault, column_no) AS fault,
                  arg_min(column_name, column_no) AS column_name
           FROM raw_cells WHERE raw_cells.fault IS NOT NULL GROUP BY line_id) USING (line_id)
WHERE reason IS NOT NULL
