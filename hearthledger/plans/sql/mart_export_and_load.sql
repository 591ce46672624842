-- A profile of every column of the three marts, also of empty ones.
-- uses: household_master_mart, household_category_mart, category_share_by_quintile, category_names
WITH declared AS (
    SELECT unnest(['household_master', 'household_category_spend', 'category_share_by_quintile'])
               AS table_name,
           unnest([key_names || ['multiplier', 'e2', 'e3', 'e1', 'p2', 'p3', 'household_size',
                                 'total_monthly_expenditure', 'final_weight', 'mpce',
                                 'winsor_scale_factor', 'mpce_quintile'],
                   key_names || ['category', 'category_spend', 'mpce_quintile', 'final_weight',
                                 'winsor_scale_factor'],
                   ['sector', 'mpce_quintile'] || categories]) AS names
    FROM (SELECT ['fsu_serial_no', 'sector', 'state', 'nss_region', 'district', 'stratum',
                  'sub_stratum', 'panel', 'sub_sample', 'fod_sub_region', 'sample_su_no',
                  'sample_sub_division_no', 'second_stage_stratum_no', 'sample_hhld_no']
                     AS key_names,
                 list(category ORDER BY category) AS categories
          FROM category_names)
), mart_rows AS (
    SELECT 'household_master' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM household_master_mart
    UNION ALL
    SELECT 'household_category_spend', list_value(*COLUMNS(*))
    FROM (SELECT * REPLACE (length(category) AS category) FROM household_category_mart)
    UNION ALL
    SELECT 'category_share_by_quintile', list_value(*COLUMNS(*)) FROM category_share_by_quintile
)
SELECT table_name, column_no, column_name, count(cells) AS row_count,
       count(cells) - count(cells[column_no]) AS null_count, sum(cells[column_no]) AS value_sum
FROM (SELECT table_name, generate_subscripts(names, 1)::INT AS column_no,
             unnest(names) AS column_name
      FROM declared)
LEFT JOIN mart_rows USING (table_name)
GROUP BY table_name, column_no, column_name
