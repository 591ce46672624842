-- Every version of every spend line. Original rows sort first and tie with each other.
SELECT * EXCLUDE (survey_name, year, level, change_type, edited_at, received_at, remark),
       edited_at AS valid_from, first_value(edited_at) OVER afterwards AS valid_to,
       first_value(revision_id) OVER afterwards AS closed_by
FROM (SELECT * FROM level14_spend
      UNION ALL BY NAME
      SELECT DISTINCT * FROM spend_revisions WHERE change_type IN ('upsert', 'delete'))
WINDOW afterwards AS (
    PARTITION BY fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum, panel,
                 sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                 second_stage_stratum_no, sample_hhld_no, questionnaire_no, item_code
    ORDER BY edited_at NULLS FIRST, revision_id GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING)
QUALIFY change_type IS DISTINCT FROM 'delete'
