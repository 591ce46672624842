-- Households with capped MPCE and its scale factor.
-- uses: capped
SELECT * EXCLUDE (household) FROM capped
