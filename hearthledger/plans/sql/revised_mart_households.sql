-- The households of the mart as it is rebuilt from the revised spend lines.
-- uses: apply_spend_revisions
WITH level14_spend AS (SELECT * FROM apply_spend_revisions)
SELECT * FROM (${mart_households})
