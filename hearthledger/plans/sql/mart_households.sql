-- The mart with one row per household, however often it is listed.
-- uses: mart
SELECT household, sector, mpce, mpce_quintile, count(*) AS listings,
       coalesce(sum(multiplier), 0) AS multipliers
FROM mart GROUP BY ALL
