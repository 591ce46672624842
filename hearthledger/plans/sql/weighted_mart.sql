-- Mart rows with a positive weight, and the households and persons of their sector and quintile.
-- uses: mart
SELECT household, sector, mpce_quintile, final_weight, winsor_scale_factor,
       total_monthly_expenditure,
       sum(final_weight) OVER segment AS segment_households,
       sum(final_weight * household_size) OVER segment AS segment_persons
FROM mart WHERE final_weight > 0
WINDOW segment AS (PARTITION BY sector, mpce_quintile)
