-- The household mart rebuilt in full from the revised spend lines.
-- uses: apply_spend_revisions
WITH level14_spend AS (SELECT * FROM apply_spend_revisions)
SELECT * FROM (${household_master_mart})
