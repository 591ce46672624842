-- The household list with miskeyed rows relinked, and one row per key.
-- uses: keyed_households, spend_lines
WITH listed AS (
    SELECT fsu_serial_no, second_stage_stratum_no, sample_hhld_no FROM keyed_households
    GROUP BY ALL HAVING count(DISTINCT household) = 1
), spending AS (
    SELECT fsu_serial_no, second_stage_stratum_no, sample_hhld_no, min(household) AS true_key
    FROM spend_lines GROUP BY ALL HAVING count(DISTINCT household) = 1
)
SELECT coalesce(true_key, h.household) AS household, max(multiplier) AS multiplier,
       bool_or(coalesce(true_key, h.household) IS DISTINCT FROM h.household) AS relinked
FROM keyed_households h NATURAL LEFT JOIN (FROM listed NATURAL JOIN spending)
GROUP BY 1
