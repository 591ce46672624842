-- Nulls, distance and new codes of each column between the typed levels and the raw delivery.
-- uses: accepted_cells, keyed_levels, level_files
WITH compared AS (
    SELECT level, column_name, data_type,
           if(data_type = 'string' OR ends_with(column_name, '_code'), 'code', 'amount') AS kind
    FROM level_layouts JOIN level_files USING (level)
    WHERE is_loaded AND level IN (1, 2, 3, 5, 13, 14, 15) AND column_no > 18
), cells AS (
    SELECT level_no AS level, column_name, text, 1 AS earlier, 0 AS later
    FROM (SELECT level_no, COLUMNS(* EXCLUDE (level_no, household))::VARCHAR FROM keyed_levels)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (level_no))))
    UNION ALL SELECT level, column_name, text, 0, 1 FROM accepted_cells
), counted AS (
    SELECT level, column_name, text IS NOT NULL AS is_filled,
           if(data_type = 'string', text, NULL) AS code,
           if(data_type = 'string', NULL, try_cast(text AS DOUBLE)) AS number,
           sum(earlier) AS earlier_rows, sum(later) AS later_rows
    FROM cells JOIN compared USING (level, column_name) GROUP BY ALL
), gaps AS (
    SELECT *, nullif(sum(earlier_rows) OVER whole, 0) AS earlier_total,
           nullif(sum(later_rows) OVER whole, 0) AS later_total,
           abs(earlier_rows / earlier_total - later_rows / later_total) AS gap,
           abs(sum(earlier_rows) OVER (whole ORDER BY number) / earlier_total
               - sum(later_rows) OVER (whole ORDER BY number) / later_total) AS gap_so_far
    FROM counted WINDOW whole AS (PARTITION BY level, column_name, is_filled)
)
SELECT level, column_name, kind,
       100 * sum(if(is_filled, 0, earlier_rows)) / nullif(sum(earlier_rows), 0) AS earlier_null_pct,
       100 * sum(if(is_filled, 0, later_rows)) / nullif(sum(later_rows), 0) AS later_null_pct,
       if(kind = 'code', sum(gap) FILTER (is_filled) / 2, max(gap_so_far) FILTER (is_filled))
           AS distance,
       if(kind = 'code', count(*) FILTER (is_filled AND earlier_rows = 0), NULL) AS new_codes
FROM compared LEFT JOIN gaps USING (level, column_name) GROUP BY level, column_name, kind
