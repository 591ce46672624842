-- Revisions per UTC day and state once the whole log has arrived.
SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_date, state, count(*) AS revisions,
       count(*) FILTER (change_type = 'upsert') AS upserts,
       count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (delay > 86400) AS late_revisions, max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(edited_at)) / 1e6 AS delay
      FROM spend_revisions)
GROUP BY ALL
