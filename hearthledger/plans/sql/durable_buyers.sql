-- Households with durables spend.
-- uses: master
SELECT unnest(household), e3 FROM master WHERE e3 > 0
