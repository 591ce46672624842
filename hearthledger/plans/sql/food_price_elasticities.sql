-- Weighted least squares of log quantity per head on the log local price and log MPCE.
-- uses: master, keyed_levels
WITH pairs AS (
    SELECT h.sector, item_code, final_weight AS w, ln(mpce) AS m,
           ln(total_consumption_quantity / h.household_size) AS y,
           ln(median(total_consumption_value_rs / total_consumption_quantity)
              OVER (PARTITION BY h.sector, h.fsu_serial_no, item_code)) AS p
    FROM master h JOIN keyed_levels USING (household)
    WHERE level_no = 5 AND h.sector IN (1, 2) AND final_weight > 0 AND mpce > 0
      AND item_code IS NOT NULL AND total_consumption_quantity > 0
      AND total_consumption_value_rs > 0
), centred AS (
    SELECT sector, item_code, w, p - sum(w * p) OVER fit / sum(w) OVER fit AS p,
           m - sum(w * m) OVER fit / sum(w) OVER fit AS m,
           y - sum(w * y) OVER fit / sum(w) OVER fit AS y
    FROM pairs WINDOW fit AS (PARTITION BY sector, item_code)
)
SELECT sector, item_code, food_lines,
       if(solvable, (py - my * pm / mm) / (pp - pm * pm / mm), NULL) AS price_elasticity,
       (my - price_elasticity * pm) / mm AS spend_elasticity
FROM (SELECT sector, item_code, count(*) AS food_lines, sum(w * p * p) AS pp, sum(w * m * m) AS mm,
             sum(w * p * m) AS pm, sum(w * p * y) AS py, sum(w * m * y) AS my,
             least(pp, mm) / sum(w) >= 1e-6 AND pm * pm / pp / mm <= 0.99 AS solvable
      FROM centred GROUP BY sector, item_code)
