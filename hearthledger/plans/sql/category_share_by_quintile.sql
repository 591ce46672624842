-- The share mart.
-- uses: long_shares
SELECT sector, mpce_quintile,
       shares[1] AS conveyance_rent_share, shares[2] AS durable_goods_share,
       shares[3] AS education_medical_share, shares[4] AS food_share,
       shares[5] AS fuel_light_share, shares[6] AS consumables_share,
       shares[7] AS misc_share, shares[8] AS pan_tobacco_share
FROM (SELECT sector, mpce_quintile, list(share ORDER BY category) AS shares
      FROM long_shares GROUP BY ALL)
