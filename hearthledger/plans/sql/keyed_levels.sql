-- The rows of all typed levels with `level_no` and the whole household key as one value, in which
-- a null equals a null.
SELECT *,
       struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum, panel,
                   sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                   second_stage_stratum_no, sample_hhld_no) AS household
FROM (SELECT 1 AS level_no, * FROM level01_households
      UNION ALL BY NAME SELECT 2 AS level_no, * FROM level02_persons
      UNION ALL BY NAME SELECT 3 AS level_no, * FROM level03_profiles
      UNION ALL BY NAME SELECT 5 AS level_no, * FROM level05_food
      UNION ALL BY NAME SELECT 13 AS level_no, * FROM level13_durables
      UNION ALL BY NAME SELECT 14 AS level_no, * FROM level14_spend
      UNION ALL BY NAME SELECT 15 AS level_no, * FROM level15_visits)
