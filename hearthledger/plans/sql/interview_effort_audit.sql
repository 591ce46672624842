-- Minutes and spend lines per visit, by field office and questionnaire.
-- uses: keyed_visits, spend_lines
WITH held AS (
    SELECT household, fod_sub_region, questionnaire_no, avg(interview_minutes) AS minutes
    FROM keyed_visits WHERE questionnaire_no IN ('F', 'C', 'D') GROUP BY ALL
), counted AS (
    SELECT fod_sub_region, questionnaire_no, minutes, count(is_annual) AS lines,
           avg(count(is_annual)) OVER (PARTITION BY questionnaire_no) AS usual
    FROM held LEFT JOIN spend_lines USING (household, fod_sub_region, questionnaire_no)
    GROUP BY household, fod_sub_region, questionnaire_no, minutes
)
SELECT fod_sub_region, questionnaire_no, count(*) AS visits,
       count(*) FILTER (lines = 0) AS empty_visits, avg(minutes) AS mean_minutes,
       avg(lines) AS lines_per_visit, avg(100 * lines / nullif(usual, 0)) AS lines_index
FROM counted GROUP BY ALL
