-- The spend lines after their last revisions. Original rows sort last and tie with each other.
SELECT * EXCLUDE (change_type, edited_at, received_at, remark)
FROM (SELECT * FROM level14_spend
      UNION ALL BY NAME
      SELECT DISTINCT * FROM spend_revisions WHERE change_type IN ('upsert', 'delete'))
QUALIFY change_type IS DISTINCT FROM 'delete'
    AND rank() OVER (PARTITION BY fsu_serial_no, sector, state, nss_region, district, stratum,
                                  sub_stratum, panel, sub_sample, fod_sub_region, sample_su_no,
                                  sample_sub_division_no, second_stage_stratum_no, sample_hhld_no,
                                  questionnaire_no, item_code
                     ORDER BY edited_at DESC NULLS LAST, revision_id DESC) = 1
