-- Yes, no and unknown answers to the questions of levels 4, 7 and 11 of the raw delivery.
-- uses: accepted_rows, level_files
WITH level01_households AS (SELECT * FROM accepted_rows WHERE level_no = 1),
     level14_spend AS (SELECT * FROM accepted_rows WHERE level_no = 14),
     level15_visits AS (SELECT * FROM accepted_rows WHERE level_no = 15),
questions AS (
    SELECT level, column_name AS question FROM level_layouts JOIN level_files USING (level)
    WHERE is_loaded AND level IN (4, 7, 11) AND column_no > 18 AND data_type = 'string'
      AND column_name <> 'television_service'
), answers AS (
    SELECT struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum,
                       panel, sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                       second_stage_stratum_no, sample_hhld_no) AS household,
           q.level, question, bool_or(texts[question] = '1') AS yes
    FROM accepted_rows JOIN questions q ON q.level = level_no
    WHERE texts[question] IN ('1', '2') GROUP BY ALL
)
SELECT sector, mpce_quintile, level, question, count(*) FILTER (yes) AS yes_households,
       count(*) FILTER (NOT yes) AS no_households, count(*) - count(yes) AS unknown_households,
       sum(if(yes, final_weight, 0)) AS yes_represented,
       100 * sum(if(yes, final_weight, 0)) / sum(final_weight) FILTER (yes IS NOT NULL) AS yes_pct
FROM (FROM (${weighted_mart}), questions) LEFT JOIN answers USING (household, level, question)
GROUP BY ALL
