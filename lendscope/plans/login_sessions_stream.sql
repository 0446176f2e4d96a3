-- Login sessions per user: logins at most 30 minutes apart, each login once, with the distinct addresses.
WITH l AS (
    SELECT DISTINCT id, user_id, ip, updated_at FROM login_log WHERE user_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN updated_at - lag(updated_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM l WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY updated_at, id) AS n FROM marked
)
SELECT user_id, timezone('UTC', min(updated_at)) AS session_start, timezone('UTC', max(updated_at)) AS session_end,
       count(*) AS logins, count(DISTINCT ip) AS addresses
FROM numbered GROUP BY user_id, n
