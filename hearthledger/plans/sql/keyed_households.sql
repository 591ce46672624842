-- The household list with its whole key as one value, in which a null equals a null.
SELECT *,
       struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum, panel,
                   sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                   second_stage_stratum_no, sample_hhld_no) AS household
FROM level01_households
