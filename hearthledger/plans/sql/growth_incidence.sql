-- Growth in twenty classes of persons, as steps of each wave's generalised Lorenz curve.
-- uses: wave_persons
WITH placed AS (
    SELECT *, sum(heads) OVER wave AS total,
           sum(heads) OVER (wave ORDER BY mpce ROWS UNBOUNDED PRECEDING) - heads AS below
    FROM wave_persons WHERE state IS NULL WINDOW wave AS (PARTITION BY sector, is_later)
), curves AS (
    SELECT sector, fractile_class, sum(spend) FILTER (NOT is_later) AS earlier,
           sum(spend) FILTER (is_later) AS later
    FROM (SELECT *, mpce * least(greatest(fractile_class * total / 20 - below, 0), heads) / total
                        AS spend
          FROM (SELECT *, unnest(range(1, 21))::INT AS fractile_class FROM placed))
    GROUP BY sector, fractile_class
), classes AS (
    SELECT sector, fractile_class, later / earlier AS cumulative_growth_ratio,
           20 * (earlier - lag(earlier, 1, 0) OVER poorer) AS earlier_mpce,
           20 * (later - lag(later, 1, 0) OVER poorer) AS later_mpce,
           max(later) OVER whole / max(earlier) OVER whole AS overall
    FROM curves WINDOW whole AS (PARTITION BY sector), poorer AS (whole ORDER BY fractile_class)
)
SELECT sector, fractile_class, earlier_mpce, later_mpce, later_mpce / earlier_mpce AS growth_ratio,
       cumulative_growth_ratio, growth_ratio / overall AS relative_growth
FROM classes
