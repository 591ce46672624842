-- Unweighted mean MPCE per sector.
-- uses: mart
SELECT sector, avg(mpce) AS average_mpce, count(*) AS number_of_households FROM mart GROUP BY ALL
