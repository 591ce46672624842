-- Households beside the category rows of their short key.
-- uses: mart, household_category_mart
SELECT mart.sector, mpce, category, category_spend
FROM mart JOIN household_category_mart
    USING (fsu_serial_no, second_stage_stratum_no, sample_hhld_no)
