-- Coverage, copies and conflicts of each typed level.
-- uses: keyed_levels
WITH present AS (
    SELECT DISTINCT level_no, household,
           (fsu_serial_no, second_stage_stratum_no, sample_hhld_no) AS short_key
    FROM keyed_levels
), listed AS (
    SELECT household, short_key FROM present WHERE level_no = 1
), orphans AS (
    SELECT * FROM present ANTI JOIN listed USING (household)
), grains AS (
    SELECT level_no, sum(copies - 1) AS surplus, count(*) AS versions
    FROM (SELECT *, count(*) AS copies FROM keyed_levels GROUP BY ALL)
    GROUP BY level_no, household, person_srl_no, item_code,
             if(level_no IN (14, 15), questionnaire_no, NULL)
)
SELECT level,
       (SELECT count(*) FROM present WHERE level_no = level) AS households,
       (SELECT count(*) FROM orphans WHERE level_no = level) AS orphan_households,
       (SELECT count(*) FROM orphans SEMI JOIN listed USING (short_key) WHERE level_no = level)
           AS near_miss_households,
       (SELECT count(*) FROM listed)
           - (SELECT count(*) FROM present SEMI JOIN listed USING (household)
                         WHERE level_no = level)
           AS absent_households,
       (SELECT coalesce(sum(surplus), 0)::BIGINT FROM grains WHERE level_no = level)
                   AS surplus_copies,
       (SELECT count(*) FROM grains WHERE level_no = level AND versions > 1) AS conflicting_keys
FROM (SELECT unnest([1, 2, 3, 5, 13, 14, 15]) AS level)
