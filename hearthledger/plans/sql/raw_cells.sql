-- Every field of the well-shaped lines, with its text and any fault.
-- uses: raw_lines
SELECT line_id, level, column_no, column_name, data_type,
       if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS unquoted,
       if(unquoted IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, unquoted) AS text,
       try_cast(split_part(text, '.', 1) AS BIGINT) AS whole,
       CASE WHEN text IS NULL THEN if(is_required, 'missing', NULL)
            WHEN data_type = 'string' THEN NULL
            WHEN NOT regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'type'
            WHEN data_type = 'double' THEN if(abs(try_cast(text AS DOUBLE)) <= 1e308, NULL, 'type')
            WHEN regexp_matches(text, '\..*[1-9]') OR whole IS NULL THEN 'type'
            WHEN data_type = 'int' AND try_cast(whole AS INT) IS NULL THEN 'type'
       END AS fault
FROM (SELECT line_id, level, unnest(fields) AS field,
             generate_subscripts(fields, 1)::INT AS column_no
      FROM raw_lines WHERE has_shape)
JOIN level_layouts USING (level, column_no)
