-- Daily funnel per registration day and app from the first registration day to 2024-06-30.
WITH acc AS (
    SELECT id, lower(trim(app_name)) AS app, CAST(timezone('UTC', created_at) AS DATE) AS day
    FROM user_account
    WHERE lower(trim(app_name)) IN ('app_alpha', 'app_beta') AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), g AS (
    SELECT day, app, count(*) AS reg,
           count(*) FILTER (WHERE id IN (SELECT user_id FROM user_identity)) AS au,
           count(*) FILTER (WHERE id IN (SELECT user_id FROM application)) AS ap,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bill b WHERE b.user_id = acc.id
                                          AND CAST(timezone('UTC', b.created_at) AS DATE) = acc.day)) AS pa
    FROM acc GROUP BY 1, 2
), an AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(app_name)) AS app, count(*) AS n
    FROM application WHERE status <> 20 GROUP BY 1, 2
), spine AS (
    SELECT CAST(d AS DATE) AS day, a.app
    FROM generate_series((SELECT min(day) FROM acc), DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES ('app_alpha'), ('app_beta')) a(app)
)
SELECT s.day, s.app AS app_name, CAST(coalesce(g.reg, 0) AS BIGINT) AS register_num,
       CAST(coalesce(g.au, 0) AS BIGINT) AS auth_num, CAST(coalesce(g.ap, 0) AS BIGINT) AS application_pepolenum,
       CAST(coalesce(an.n, 0) AS BIGINT) AS application_num, CAST(coalesce(g.pa, 0) AS BIGINT) AS remit_num
FROM spine s LEFT JOIN g ON g.day = s.day AND g.app = s.app LEFT JOIN an ON an.day = s.day AND an.app = s.app
