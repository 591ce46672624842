-- Every figure of the dashboard.
-- uses: kpi_summary, state_leaderboard, sliced_mart, category_sums, category_names
SELECT sector_label AS slice, 'kpi' AS visual, 0::BIGINT AS member,
       unnest(['weighted_mpce', 'households_represented']) AS series,
       unnest([weighted_mpce, households_represented]) AS value
FROM kpi_summary
UNION ALL
SELECT sector_label, 'quintile', mpce_quintile, 'weighted_mpce',
       sum(mpce * final_weight) / nullif(sum(final_weight), 0)
FROM sliced_mart GROUP BY sector_label, mpce_quintile
UNION ALL
SELECT sector_label, 'state', state, state_name, weighted_mpce FROM state_leaderboard
UNION ALL
SELECT sector_label, 'category', mpce_quintile, names.category,
       100 * sum(if(sums.category = names.category, category_spend, 0) * winsor_scale_factor
           * final_weight)
           / nullif(sum(category_spend * winsor_scale_factor * final_weight), 0)
FROM sliced_mart JOIN category_sums sums USING (household), category_names names
GROUP BY sector_label, mpce_quintile, names.category
