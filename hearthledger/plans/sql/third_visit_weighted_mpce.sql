-- MPCE weighted by the multiplier of each household's last visit.
-- uses: master, capped, keyed_visits, benchmarks
WITH thirds AS (
    SELECT household, last(questionnaire_no ORDER BY latest, strpos('FCD', questionnaire_no))
               AS questionnaire_no
    FROM (SELECT struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum,
                             sub_stratum, panel, sub_sample, fod_sub_region, sample_su_no,
                             sample_sub_division_no, second_stage_stratum_no, sample_hhld_no)
                     AS household, questionnaire_no, max(visited_at) AS latest
          FROM visit_log WHERE questionnaire_no IN ('F', 'C', 'D') GROUP BY ALL)
    GROUP BY household HAVING count(latest) = 3
), weights AS (
    SELECT household, avg(multiplier / 100) AS own
    FROM thirds JOIN keyed_visits USING (household, questionnaire_no) GROUP BY household
)
SELECT stage, sector, count(*) AS households, count(*) - count(own) AS fallback_households,
       coalesce(sum(coalesce(own, final_weight)), 0) AS households_represented,
       sum(mpce * coalesce(own, final_weight)) / nullif(households_represented, 0) AS weighted_mpce,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS level1_mpce,
       100 * abs(weighted_mpce - benchmark) / benchmark AS gap_pct
FROM (SELECT 'uncapped' AS stage, * FROM master
      UNION ALL BY NAME SELECT 'capped' AS stage, * FROM capped)
LEFT JOIN weights USING (household) LEFT JOIN benchmarks USING (sector)
GROUP BY stage, sector, benchmark
