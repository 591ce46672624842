-- The summary of the marts of the raw delivery.
-- uses: delivered_mart_summary
SELECT * FROM delivered_mart_summary WHERE category IS NOT NULL
