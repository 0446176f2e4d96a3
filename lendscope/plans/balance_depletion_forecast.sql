-- Least-squares balance trend over each account's last 24 hours of readings, and when it reaches zero.
WITH r AS (
    SELECT * FROM balance_reading WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, themoment ORDER BY created_at DESC, reading_id DESC) = 1
), last AS (
    SELECT account_id, max(themoment) AS lm FROM r GROUP BY 1
), pts AS (
    SELECT r.*, epoch(r.themoment) / 86400.0 AS t, CAST(r.balance AS DOUBLE) AS b, last.lm
    FROM r JOIN last USING (account_id) WHERE r.themoment >= last.lm - INTERVAL 24 HOUR
), fit AS (
    SELECT account_id, arg_max(supplier, themoment) AS supplier, max(lm) AS lm, arg_max(b, themoment) AS lb,
           count(*) AS n, regr_slope(b, t) AS slope, regr_intercept(b, t) AS icpt, max(t) AS tl, var_pop(t) AS vt
    FROM pts GROUP BY 1
), out AS (
    SELECT *, CASE WHEN n >= 2 AND vt > 0 AND slope < 0 THEN -(icpt + slope * tl) / slope END AS dz FROM fit
)
SELECT account_id, supplier, timezone('UTC', lm) AS last_moment, lb AS last_balance,
       CASE WHEN vt > 0 THEN slope END AS slope_per_day, CAST(n AS BIGINT) AS points, dz AS days_to_zero,
       timezone('UTC', lm + to_microseconds(CAST(dz * 86400000000 AS BIGINT))) AS zero_at
FROM out
