-- Four shares of the poorest and richest quintile.
-- uses: category_share_by_quintile
SELECT sector, mpce_quintile, food_share, durable_goods_share, education_medical_share,
       fuel_light_share
FROM category_share_by_quintile WHERE sector IN (1, 2) AND mpce_quintile IN (1, 5)
