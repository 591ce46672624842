-- The size and checksum of every standing answer.
-- uses: rural_households, overall_mpce_stats, sector_average_mpce, category_totals, top_households
-- uses: sector_quintile_average, household_category_listing, above_average_households, state_rank
-- uses: extreme_quintile_shares
SELECT 'rural_households' AS report, count(*) AS row_count, sum(mpce) AS measure_sum
FROM rural_households
UNION ALL SELECT 'overall_mpce_stats', count(*), sum(average_mpce) FROM overall_mpce_stats
UNION ALL SELECT 'sector_average_mpce', count(*), sum(average_mpce) FROM sector_average_mpce
UNION ALL SELECT 'category_totals', count(*), sum(total_spend) FROM category_totals
UNION ALL SELECT 'top_households', count(*), sum(mpce) FROM top_households
UNION ALL SELECT 'sector_quintile_average', count(*), sum(average_mpce) FROM sector_quintile_average
UNION ALL SELECT 'household_category_listing', count(*), sum(category_spend)
          FROM household_category_listing
UNION ALL SELECT 'above_average_households', count(*), sum(mpce) FROM above_average_households
UNION ALL SELECT 'state_rank', count(*), sum(average_mpce) FROM state_rank
UNION ALL SELECT 'extreme_quintile_shares', count(*), sum(food_share) FROM extreme_quintile_shares
