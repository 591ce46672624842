-- The ten households with the highest MPCE.
-- uses: mart
SELECT row_number() OVER (ORDER BY mpce DESC, fsu_serial_no, second_stage_stratum_no,
       sample_hhld_no,
                          sector)::INT AS place,
       fsu_serial_no, second_stage_stratum_no, sample_hhld_no, sector, mpce
FROM mart QUALIFY place <= 10
