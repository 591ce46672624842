-- The capped master with quintiles. The number of cuts below a value follows from its rank, so no
-- quantile is needed.
-- uses: capped
SELECT *,
       greatest(1, ceil((rank() OVER (PARTITION BY sector ORDER BY mpce) - 1) * 5
                        / greatest(count(*) OVER (PARTITION BY sector) - 1, 1)))::INT
                            AS mpce_quintile
FROM capped
