-- Every rural household.
-- uses: mart
SELECT fsu_serial_no, sector, mpce, mpce_quintile FROM mart WHERE sector = 1
