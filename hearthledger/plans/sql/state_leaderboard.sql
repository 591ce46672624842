-- Named states by weighted MPCE. Rounding keeps float noise from splitting a tie.
-- uses: sliced_mart
SELECT *,
       if(weighted_mpce IS NULL, NULL,
          rank() OVER (PARTITION BY sector_label ORDER BY round(weighted_mpce, 7) DESC))::INT
              AS mpce_rank
FROM (SELECT sector_label, state, coalesce(state_name, state::VARCHAR) AS state_name,
             count(*) AS households,
             sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
      FROM sliced_mart LEFT JOIN state_names USING (state) GROUP BY ALL)
