-- Spend lines with their category.
-- uses: spend_lines
SELECT unnest(household), questionnaire_no, section, item_code, monthly_value, category
FROM spend_lines
