-- Gini and Theil indices. Each gap between neighbouring values counts once for every pair of
-- persons that it separates.
-- uses: persons_by_state
WITH placed AS (
    SELECT *, sum(heads) OVER whole AS total, sum(heads * mpce) OVER whole / total AS mean,
           sum(heads) OVER upward / total AS reached,
           coalesce(lead(mpce) OVER upward - mpce, 0) AS gap
    FROM persons_by_state
    WINDOW whole AS (PARTITION BY sector, state),
           upward AS (PARTITION BY sector, state ORDER BY mpce)
)
SELECT sector, state, count(*) AS households, max(mean) AS mean_mpce,
       sum(gap * reached * (1 - reached) / mean) AS gini,
       sum(heads / total * mpce / mean * ln(mpce / mean)) AS theil
FROM placed GROUP BY ALL
