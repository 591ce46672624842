-- Each state's range of ranks. Rounding keeps float noise from splitting a tie.
-- uses: master, capped
WITH means AS (
    SELECT is_capped, counted, state, sum(mpce * weight) / nullif(sum(weight), 0) AS mean
    FROM (SELECT is_capped, state, mpce, unnest(['rows', 'households', 'persons']) AS counted,
                 unnest([1, final_weight, final_weight * household_size]) AS weight
          FROM (SELECT *, false AS is_capped FROM master
                UNION ALL BY NAME SELECT *, true AS is_capped FROM capped))
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY is_capped, counted ORDER BY round(mean, 7) DESC) AS place
    FROM means WHERE mean IS NOT NULL
)
SELECT state, coalesce(state_name, state::VARCHAR) AS state_name,
       (max(place) FILTER (is_capped AND counted = 'households'))::INT AS mpce_rank,
       min(place)::INT AS best_rank, max(place)::INT AS worst_rank,
       min(mean) AS lowest_mean, max(mean) AS highest_mean
FROM ranked LEFT JOIN state_names USING (state) GROUP BY ALL
