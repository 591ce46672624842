-- Each item's share in the spend of capped households and of the others.
-- uses: mart, spend_lines
SELECT sector, item_code, tail_lines,
       100 * tail / nullif(sum(tail) OVER (PARTITION BY sector), 0) AS tail_share,
       100 * rest / nullif(sum(rest) OVER (PARTITION BY sector), 0) AS rest_share
FROM (SELECT mart.sector, item_code, count(*) FILTER (winsor_scale_factor < 1) AS tail_lines,
             coalesce(sum(monthly_value * final_weight) FILTER (winsor_scale_factor < 1), 0)
                 AS tail,
             coalesce(sum(monthly_value * final_weight) FILTER (winsor_scale_factor >= 1), 0)
                 AS rest
      FROM mart JOIN spend_lines USING (household) GROUP BY ALL)
