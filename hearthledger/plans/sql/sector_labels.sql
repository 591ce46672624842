-- The sectors of the household list.
SELECT DISTINCT sector,
       CASE sector WHEN 1 THEN 'Rural' WHEN 2 THEN 'Urban' ELSE sector::VARCHAR END AS sector_label
FROM level01_households
