-- The accepted rows of every level but 2 and 3, with the columns that the analysis reads.
-- uses: accepted_cells
SELECT level_no, texts, texts['survey_name'] AS survey_name, texts['year'] AS year,
       wholes['fsu_serial_no'] AS fsu_serial_no, wholes['sector']::INT AS sector,
       wholes['state'] AS state, wholes['nss_region']::INT AS nss_region,
       wholes['district']::INT AS district, wholes['stratum']::INT AS stratum,
       wholes['sub_stratum']::INT AS sub_stratum, wholes['panel']::INT AS panel,
       wholes['sub_sample']::INT AS sub_sample, wholes['fod_sub_region']::INT AS fod_sub_region,
       wholes['sample_su_no']::INT AS sample_su_no,
       wholes['sample_sub_division_no']::INT AS sample_sub_division_no,
       wholes['second_stage_stratum_no']::INT AS second_stage_stratum_no,
       wholes['sample_hhld_no'] AS sample_hhld_no, texts['questionnaire_no'] AS questionnaire_no,
       wholes['level']::INT AS level, texts['section'] AS section,
       wholes['item_code']::INT AS item_code, texts['value_in_rs']::DOUBLE AS value_in_rs,
       wholes['household_size']::INT AS household_size, wholes['multiplier'] AS multiplier
FROM (SELECT level AS level_no, map(list(column_name), list(text)) AS texts,
             map(list(column_name), list(whole)) AS wholes
      FROM accepted_cells WHERE level NOT IN (2, 3) GROUP BY level, line_id)
