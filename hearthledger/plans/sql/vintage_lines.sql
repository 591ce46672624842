-- A full copy of the spend lines for every vintage.
-- uses: spend_line_history, vintage_days
WITH level14_spend AS (
    SELECT * FROM spend_line_history JOIN vintage_days
    ON (valid_from IS NULL OR epoch_us(valid_from) < epoch_us(as_of + 1))
        AND (epoch_us(valid_to) < epoch_us(as_of + 1)) IS NOT TRUE)
SELECT * FROM (${spend_lines})
