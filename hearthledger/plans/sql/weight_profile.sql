-- The shape and multiplier of each typed level.
-- uses: keyed_levels
SELECT widths.level, count(level_no) AS row_count, column_count,
       lower(typeof(min(multiplier))) AS multiplier_type,
       count(level_no) - count(multiplier) AS null_multipliers,
       min(multiplier) AS min_multiplier, max(multiplier) AS max_multiplier
FROM (SELECT level, count(*)::INT AS column_count FROM level_layouts
      WHERE level IN (1, 2, 3, 5, 13, 14, 15) GROUP BY level) widths
LEFT JOIN keyed_levels ON level_no = widths.level
GROUP BY widths.level, column_count
