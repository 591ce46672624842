-- States by unweighted mean MPCE. Rounding keeps float noise from splitting a tie.
-- uses: mart
SELECT *, rank() OVER (ORDER BY round(average_mpce, 7) DESC)::INT AS mpce_rank
FROM (SELECT state, avg(mpce) AS average_mpce FROM mart GROUP BY ALL)
