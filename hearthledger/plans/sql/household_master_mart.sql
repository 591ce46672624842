-- The household mart.
-- uses: mart
SELECT * EXCLUDE (household) FROM mart
