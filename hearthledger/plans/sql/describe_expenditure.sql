-- Summary statistics of three columns of the capped master.
-- uses: capped
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT measure, [mpce, winsor_scale_factor, total_monthly_expenditure][place] AS x
      FROM (VALUES (1, 'mpce'), (2, 'winsor_scale_factor'), (3, 'total_monthly_expenditure'))
           measures(place, measure)
      LEFT JOIN capped ON true)
GROUP BY measure
