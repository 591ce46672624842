-- Unweighted statistics of all households.
-- uses: mart
SELECT count(*) AS total_households, avg(mpce) AS average_mpce, min(mpce) AS lowest_mpce,
       max(mpce) AS highest_mpce
FROM mart
