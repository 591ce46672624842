-- Weighted MPCE from each half-sample, per sector and state and per sector.
-- uses: mart
SELECT sector, state, sum(households)::BIGINT AS households,
       max(mean) FILTER (sub_sample = 1) AS first_half_mpce,
       max(mean) FILTER (sub_sample = 2) AS second_half_mpce,
       50 * abs(first_half_mpce - second_half_mpce) / nullif(abs(avg(mean)), 0) AS divergence_pct
FROM (SELECT sector, state, sub_sample, count(*) AS households,
             sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS mean
      FROM mart WHERE sub_sample IN (1, 2) GROUP BY sector, sub_sample, ROLLUP (state))
GROUP BY sector, state
