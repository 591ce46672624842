-- Listed households by whether and why they get no MPCE.
-- uses: listing_outcomes
SELECT sector, outcome, count(*) AS households, coalesce(sum(final_weight), 0) AS weight_total
FROM listing_outcomes GROUP BY ALL
