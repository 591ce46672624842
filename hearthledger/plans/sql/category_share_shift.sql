-- The change of each share from the poorest quintile to the richest.
-- uses: long_shares
SELECT sector, category, max(share) FILTER (mpce_quintile = 1) AS poorest_share,
       max(share) FILTER (mpce_quintile = 5) AS richest_share,
       richest_share - poorest_share AS difference,
       richest_share / nullif(poorest_share, 0) AS ratio
FROM long_shares GROUP BY sector, category
