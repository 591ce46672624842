-- The gap between urban and rural spend per head, by quintile and category, and the part of MPCE
-- that no category explains.
-- uses: spend_per_head, mart
WITH means AS (
    SELECT sector, mpce_quintile, category,
           sum(per_head * final_weight) / nullif(sum(final_weight), 0) AS mean
    FROM spend_per_head GROUP BY ALL
), rest AS (
    SELECT sector, mpce_quintile, 'Unallocated' AS category, whole - sum(mean) AS mean
    FROM (SELECT sector, mpce_quintile,
                 sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS whole
          FROM mart GROUP BY ALL)
    JOIN means USING (sector, mpce_quintile) GROUP BY sector, mpce_quintile, whole
)
SELECT *, 100 * gap / nullif(sum(gap) OVER (PARTITION BY mpce_quintile), 0) AS gap_share
FROM (SELECT mpce_quintile, category, max(mean) FILTER (sector = 1) AS rural_per_head,
             max(mean) FILTER (sector = 2) AS urban_per_head, urban_per_head - rural_per_head AS gap
      FROM (FROM means UNION ALL FROM rest)
      WHERE sector IN (1, 2) GROUP BY mpce_quintile, category)
