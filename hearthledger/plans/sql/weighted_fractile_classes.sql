-- Twenty classes of persons per sector. Persons are counted in hundredths, which add up exactly.
-- uses: master
WITH placed AS (
    SELECT sector, mpce, heads, sum(heads) OVER whole AS total,
           sum(heads * mpce) OVER whole AS spend,
           total - sum(heads) OVER (PARTITION BY sector ORDER BY mpce DESC) AS below
    FROM (SELECT *, multiplier * household_size AS heads FROM master WHERE final_weight > 0)
    WINDOW whole AS (PARTITION BY sector)
)
SELECT sector, 1 + floor(20 * below / total)::INT AS fractile_class, count(*) AS households,
       sum(heads) / 100 AS persons, min(mpce) AS lowest_mpce, max(mpce) AS highest_mpce,
       sum(heads * mpce) / sum(heads) AS mean_mpce,
       100 * sum(heads * mpce) / nullif(max(spend), 0) AS spend_share
FROM placed GROUP BY ALL
