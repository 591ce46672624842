-- Households above the unweighted overall mean.
-- uses: mart
SELECT fsu_serial_no, sector, mpce FROM mart QUALIFY mpce > avg(mpce) OVER ()
