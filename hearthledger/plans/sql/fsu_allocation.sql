-- Two FSUs for each stratum with a spread, and every further one where it saves the most variance.
-- uses: mart
WITH members AS (
    SELECT *, sum(final_weight) OVER whole AS total,
           sum(final_weight * mpce) OVER whole / total AS mean
    FROM mart WHERE final_weight > 0 WINDOW whole AS (PARTITION BY sector)
), strata AS (
    SELECT sector, state, stratum, count(*) AS fsus, round(fsus * stddev_samp(z), 6) AS spread
    FROM (SELECT sector, state, stratum, sum(final_weight * (mpce - mean) / total) AS z
          FROM members GROUP BY sector, state, stratum, fsu_serial_no)
    GROUP BY sector, state, stratum
), further AS (
    SELECT *, unnest(range(3, spare + 3)) AS n
    FROM (SELECT *, (sum(fsus - 2) OVER (PARTITION BY sector))::BIGINT AS spare
          FROM strata WHERE spread > 0)
), won AS (
    FROM further QUALIFY spare >= row_number() OVER (
        PARTITION BY sector ORDER BY spread * spread / n / (n - 1) DESC, state, stratum)
)
SELECT strata.*, if(spread > 0, 2 + ifnull(extra, 0), fsus) AS proposed_fsus,
       spread ** 2 / fsus AS variance, spread ** 2 / proposed_fsus AS proposed_variance
FROM strata LEFT JOIN (SELECT sector, state, stratum, count(*) AS extra FROM won GROUP BY ALL)
    USING (sector, state, stratum)
