-- Households with positive weight and MPCE, under their own state and under a pooling null.
-- uses: master
SELECT sector, unnest([state, NULL]) AS state, mpce, multiplier * household_size AS heads
FROM master WHERE final_weight > 0 AND mpce > 0
