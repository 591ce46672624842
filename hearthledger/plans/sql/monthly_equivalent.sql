-- Spend lines converted to monthly values.
-- uses: spend_lines
SELECT unnest(household), questionnaire_no, section, item_code, section_major, is_annual,
       monthly_value
FROM spend_lines
