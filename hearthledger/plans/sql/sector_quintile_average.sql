-- Unweighted mean MPCE per sector and quintile.
-- uses: mart
SELECT sector, mpce_quintile, avg(mpce) AS average_mpce FROM mart GROUP BY ALL
