-- Complete listed households with weight and uncapped MPCE.
-- uses: master
SELECT * EXCLUDE (household) FROM master
