-- Households in fifty equal-width bins per sector.
-- uses: capped
WITH ranges AS (
    SELECT sector, if(min(mpce) = max(mpce), 0.5, 0) AS margin,
           min(mpce) - margin AS low, max(mpce) + margin AS high
    FROM capped WHERE sector IN (1, 2) GROUP BY sector
), bins AS (
    SELECT sector, n::INT AS bin_no, low + n * (high - low) / 50 AS bin_start,
           low + (n + 1) * (high - low) / 50 AS bin_end
    FROM ranges, range(50) numbers(n)
)
SELECT bins.*, count(mpce) AS households
FROM bins LEFT JOIN capped
    ON capped.sector = bins.sector AND mpce >= bin_start AND mpce < if(bin_no = 49, 'inf', bin_end)
GROUP BY ALL
