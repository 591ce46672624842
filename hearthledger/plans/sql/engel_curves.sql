-- Weighted regressions of each budget share on log MPCE.
-- uses: master, category_sums, category_names
WITH budgets AS (
    SELECT household, names.category,
           sum(if(sums.category = names.category, category_spend, 0)) / sum(category_spend) AS y
    FROM category_sums sums, category_names names
    GROUP BY household, names.category HAVING sum(category_spend) > 0
), fits AS (
    SELECT sector, category, count(*) AS households, sum(w * x) / sum(w) AS mean_x,
           sum(w * y) / sum(w) AS mean_share,
           if(min(x) = max(x), NULL,
              (sum(w * x * y) / sum(w) - mean_x * mean_share)
              / (sum(w * x * x) / sum(w) - mean_x * mean_x)) AS slope
    FROM (SELECT household, sector, final_weight AS w, ln(mpce) AS x
          FROM master WHERE final_weight > 0 AND mpce > 0)
    JOIN budgets USING (household) GROUP BY sector, category
)
SELECT sector, category, households, mean_share, mean_share - slope * mean_x AS intercept, slope,
       1 + slope / nullif(mean_share, 0) AS elasticity
FROM fits
