-- Weighted MPCE with the standard error of a stratified cluster sample.
-- uses: mart
WITH members AS (
    SELECT *, sum(final_weight) OVER area AS total,
           sum(final_weight * mpce) OVER area / total AS mean
    FROM (SELECT *, unnest([state, NULL]) AS shown_state FROM mart WHERE final_weight > 0)
    WINDOW area AS (PARTITION BY sector, shown_state)
), clusters AS (
    SELECT sector, shown_state, state, stratum, fsu_serial_no, max(mean) AS mean,
           sum(final_weight * (mpce - members.mean) / total) AS z
    FROM members GROUP BY ALL
), strata AS (
    SELECT sector, shown_state, max(mean) AS mean, count(*) AS n,
           n / nullif(n - 1, 0) * n * var_pop(z) AS contribution
    FROM clusters GROUP BY sector, shown_state, state, stratum
)
SELECT sector, shown_state AS state, sum(n)::BIGINT AS clusters, max(mean) AS weighted_mpce,
       sqrt(sum(contribution)) AS standard_error
FROM strata GROUP BY ALL
