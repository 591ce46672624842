-- Weighted MPCE against the published figures, before and after capping.
-- uses: master, capped, benchmarks
SELECT *, bool_and(within_tolerance) OVER (PARTITION BY stage) AS stage_passed
FROM (SELECT stage, sector,
             sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce, benchmark,
             100 * abs(weighted_mpce - benchmark) / benchmark AS gap_pct,
             coalesce(gap_pct <= 5, false) AS within_tolerance
      FROM (SELECT 'uncapped' AS stage, sector, benchmark, mpce, final_weight
            FROM benchmarks LEFT JOIN master USING (sector)
            UNION ALL
            SELECT 'capped', sector, benchmark, mpce, final_weight
            FROM benchmarks LEFT JOIN capped USING (sector))
      GROUP BY stage, sector, benchmark)
