-- Food price indices and growth of MPCE from the typed levels to the raw delivery.
-- uses: accepted_rows, delivered_mart, mart
WITH lines AS (
    SELECT false AS is_later, sector, state, item_code, multiplier,
           total_consumption_value_rs AS paid, total_consumption_quantity AS quantity
    FROM level05_food
    UNION ALL
    SELECT true, sector, state, item_code, multiplier, texts['total_consumption_value_rs']::DOUBLE,
           texts['total_consumption_quantity']::DOUBLE
    FROM accepted_rows WHERE level_no = 5
), prices AS (
    SELECT is_later, sector, state, item_code, median(paid / quantity) AS price,
           sum(paid * multiplier) / price AS basket
    FROM lines WHERE item_code IS NOT NULL AND paid > 0 AND quantity > 0 AND multiplier > 0
    GROUP BY is_later, sector, state, item_code
), indices AS (
    SELECT sector, state, count(*) AS cells,
           sum(b.price * a.basket) / sum(a.price * a.basket) AS laspeyres,
           sum(b.price * b.basket) / sum(a.price * b.basket) AS paasche,
           sqrt(laspeyres * paasche) AS fisher
    FROM prices a JOIN prices b USING (sector, state, item_code)
    WHERE NOT a.is_later AND b.is_later GROUP BY sector, ROLLUP (state)
), means AS (
    SELECT is_later, sector, state, sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS mean
    FROM (SELECT false AS is_later, sector, state, mpce, final_weight FROM mart
          UNION ALL SELECT true, sector, state, mpce, final_weight FROM delivered_mart)
    GROUP BY is_later, sector, ROLLUP (state)
), growth AS (
    SELECT sector, state,
           max(mean) FILTER (is_later) / nullif(max(mean) FILTER (NOT is_later), 0) AS growth_ratio
    FROM means GROUP BY sector, state
)
SELECT i.*, growth_ratio, growth_ratio / fisher AS real_growth_ratio
FROM indices i LEFT JOIN growth g ON i.sector = g.sector AND i.state IS NOT DISTINCT FROM g.state
