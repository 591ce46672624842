-- Geary-Khamis price levels after thirty iterations, and MPCE in real terms.
-- uses: state_leaderboard
WITH RECURSIVE iterated AS (
    SELECT 0 AS step, state, item_code, sum(total_consumption_value_rs * multiplier) AS spend,
           spend / median(total_consumption_value_rs / total_consumption_quantity) AS quantity,
           1::DOUBLE AS price_level
    FROM level05_food
    WHERE item_code IS NOT NULL AND total_consumption_quantity > 0
      AND total_consumption_value_rs > 0 AND multiplier > 0
    GROUP BY state, item_code
    UNION ALL
    SELECT step + 1, state, item_code, spend, quantity,
           sum(spend) OVER (PARTITION BY state) / sum(price * quantity) OVER (PARTITION BY state)
    FROM (SELECT *, sum(spend / price_level) OVER item / sum(quantity) OVER item AS price
          FROM iterated WHERE step < 30 WINDOW item AS (PARTITION BY item_code))
)
SELECT state, price_level, weighted_mpce, weighted_mpce / price_level AS real_mpce
FROM (SELECT state, max(price_level) AS price_level FROM iterated WHERE step = 30 GROUP BY state)
LEFT JOIN (SELECT * FROM state_leaderboard WHERE sector_label = 'All') USING (state)
