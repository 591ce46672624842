-- Every mart row under its sector's label and under 'All'.
-- uses: mart
SELECT *,
       unnest(['All', CASE sector WHEN 1 THEN 'Rural' WHEN 2 THEN 'Urban' ELSE sector::VARCHAR END])
           AS sector_label
FROM mart
