-- The headline cards.
-- uses: mart
SELECT CASE sector WHEN 1 THEN 'Rural' WHEN 2 THEN 'Urban' ELSE coalesce(sector::VARCHAR, 'All') END
           AS sector_label,
       sector, count(*) AS households, coalesce(sum(final_weight), 0) AS households_represented,
       sum(mpce * final_weight) / nullif(sum(final_weight), 0) AS weighted_mpce
FROM mart GROUP BY ROLLUP (sector)
