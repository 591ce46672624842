-- The visit records with the whole household key as one value.
SELECT *,
       struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum, panel,
                   sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                   second_stage_stratum_no, sample_hhld_no) AS household
FROM level15_visits
