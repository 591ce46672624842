-- Spend lines with each rule that they break.
-- uses: spend_lines
SELECT unnest(household), questionnaire_no, section, item_code, value_in_rs, problem
FROM (SELECT *,
             unnest([if(section_major IS NULL, 'bad_section', NULL),
                     if(section_major NOT BETWEEN 5 AND 14, 'unknown_section', NULL),
                     if(questionnaire_no IN ('F', 'C', 'D'), NULL, 'bad_questionnaire'),
                     if(item_code IS NULL, 'no_item', NULL),
                     if(value_in_rs IS NULL, 'no_value', NULL),
                     if(value_in_rs < 0, 'negative_value', NULL)]) AS problem
      FROM spend_lines)
WHERE problem IS NOT NULL
