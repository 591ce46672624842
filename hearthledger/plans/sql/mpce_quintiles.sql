-- Households with the quintile of their uncapped MPCE.
-- uses: master
SELECT unnest(household), mpce,
       greatest(1, ceil((rank() OVER (PARTITION BY sector ORDER BY mpce) - 1) * 5
                        / greatest(count(*) OVER (PARTITION BY sector) - 1, 1)))::INT
                            AS mpce_quintile
FROM master
