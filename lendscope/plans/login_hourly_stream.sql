-- Hourly logins (distinct ids), distinct users and logins without an account.
WITH l AS (SELECT DISTINCT id, user_id, updated_at FROM login_log)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', updated_at))::TIMESTAMP AT TIME ZONE 'UTC') AS window_start,
       CAST(count(DISTINCT id) AS BIGINT) AS logins, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT id) FILTER (WHERE user_id IS NULL) AS BIGINT) AS unknown_logins
FROM l GROUP BY 1
