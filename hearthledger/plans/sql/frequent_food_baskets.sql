-- Frequent item sets, grown one item at a time on bit strings with one bit per basket.
-- uses: keyed_levels
WITH RECURSIVE eaten AS (
    SELECT sector, item_code, dense_rank() OVER (PARTITION BY sector ORDER BY household) AS basket
    FROM keyed_levels
    WHERE level_no = 5 AND sector IN (1, 2) AND item_code IS NOT NULL
        AND total_consumption_value_rs > 0
), singles AS (
    SELECT sector, item_code, string_agg(if(has_it, '1', '0'), '' ORDER BY basket)::BIT AS holders
    FROM (SELECT DISTINCT sector, basket FROM eaten)
    JOIN (SELECT DISTINCT sector, item_code FROM eaten) USING (sector)
    LEFT JOIN (SELECT DISTINCT *, true AS has_it FROM eaten) USING (sector, basket, item_code)
    GROUP BY sector, item_code HAVING 4 * count(has_it) >= count(*)
), sets AS (
    SELECT sector, [item_code] AS codes, holders FROM singles
    UNION ALL
    SELECT sector, list_append(codes, item_code), sets.holders & singles.holders
    FROM sets JOIN singles USING (sector)
    WHERE item_code > codes[-1]
      AND 4 * bit_count(sets.holders & singles.holders) >= bit_length(sets.holders)
)
SELECT sector, array_to_string(codes, ',') AS items, len(codes)::INT AS item_count,
       bit_count(holders) AS households, bit_count(holders) / bit_length(holders) AS support
FROM sets
