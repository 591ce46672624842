-- Vintage 0, and one for the end of each month in which a line was edited.
SELECT 0 AS vintage, NULL::DATE AS as_of
UNION ALL
SELECT (row_number() OVER (ORDER BY as_of))::INT, as_of
FROM (SELECT DISTINCT last_day(make_timestamp(epoch_us(edited_at))) AS as_of
      FROM spend_revisions WHERE change_type IN ('upsert', 'delete'))
