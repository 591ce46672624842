-- Each food row with the median price of its nearest area that has five, and its clean quantity.
-- uses: keyed_levels
WITH lines AS (
    SELECT household, sector, state, district, fsu_serial_no, item_code,
           total_consumption_value_rs AS value, total_consumption_quantity AS reported_quantity,
           CASE WHEN item_code IS NOT NULL AND value > 0 AND reported_quantity > 0
                THEN value / reported_quantity END AS paid
    FROM keyed_levels WHERE level_no = 5
), priced AS (
    SELECT *,
           CASE WHEN count(paid) OVER in_fsu >= 5 THEN 'fsu'
                WHEN count(paid) OVER in_district >= 5 THEN 'district'
                WHEN count(paid) OVER in_state >= 5 THEN 'state'
                WHEN count(paid) OVER in_nation >= 5 THEN 'nation' END AS price_area,
           CASE price_area WHEN 'fsu' THEN median(paid) OVER in_fsu
                           WHEN 'district' THEN median(paid) OVER in_district
                           WHEN 'state' THEN median(paid) OVER in_state
                           WHEN 'nation' THEN median(paid) OVER in_nation END AS local_price
    FROM lines
    WINDOW in_fsu AS (PARTITION BY item_code, sector, state, district, fsu_serial_no),
           in_district AS (PARTITION BY item_code, sector, state, district),
           in_state AS (PARTITION BY item_code, sector, state),
           in_nation AS (PARTITION BY item_code)
)
SELECT unnest(household), item_code, value, reported_quantity, price_area, local_price,
       CASE WHEN local_price IS NULL OR coalesce(value, 0) <= 0 THEN 'unchecked'
            WHEN paid IS NULL THEN 'imputed'
            WHEN paid < local_price / 200 THEN 'rescaled' ELSE 'kept' END AS action,
       CASE action WHEN 'imputed' THEN value / local_price
                   WHEN 'rescaled' THEN reported_quantity / 1000
                   ELSE reported_quantity END AS clean_quantity
FROM priced
