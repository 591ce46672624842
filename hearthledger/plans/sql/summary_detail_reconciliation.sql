-- Summary lines that differ from their detailed records.
-- uses: keyed_levels
WITH details AS (
    SELECT household, item_code // 10 * 10 + 9 AS item_code, count(*) AS row_count,
           sum(if(level_no = 5, total_consumption_value_rs, total_expenditure_rs)) AS amount
    FROM keyed_levels WHERE level_no IN (5, 13) AND item_code > 0 GROUP BY 1, 2
), summaries AS (
    SELECT household, item_code, count(*) AS row_count, sum(value_in_rs) AS amount
    FROM keyed_levels WHERE level_no = 14 AND item_code IN (SELECT item_code FROM details)
    GROUP BY ALL
), compared AS (
    SELECT household, item_code,
           coalesce(details.row_count, 0) AS detail_rows,
           coalesce(details.amount, 0) AS detail_value,
           coalesce(summaries.row_count, 0) AS summary_rows,
           coalesce(summaries.amount, 0) AS summary_value
    FROM details FULL JOIN summaries USING (household, item_code)
)
SELECT unnest(household), * EXCLUDE (household)
FROM compared WHERE abs(detail_value - summary_value) > 0.005
