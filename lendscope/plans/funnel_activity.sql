-- Activity funnel per day and app: four counts on their own dates, from 2023-07-01 to 2024-06-30.
WITH rng AS (
    SELECT TIMESTAMPTZ '2023-07-01 00:00:00+00' AS lo, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS hi
), reg AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(app_name)) AS app, count(*) AS n
    FROM user_account, rng WHERE created_at >= lo AND created_at < hi GROUP BY 1, 2
), au AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(app_name)) AS app, count(*) AS n
    FROM user_identity, rng WHERE created_at >= lo AND created_at < hi GROUP BY 1, 2
), firsts AS (
    SELECT * FROM application, rng WHERE created_at >= lo AND created_at < hi
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
), ap AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(app_name)) AS app, count(*) AS n
    FROM firsts GROUP BY 1, 2
), pa AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(app_name)) AS app, count(*) AS n
    FROM bill, rng WHERE created_at >= lo AND created_at < hi GROUP BY 1, 2
), spine AS (
    SELECT CAST(d AS DATE) AS day, a.app
    FROM generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES ('app_alpha'), ('app_beta')) a(app)
), v AS (
    SELECT s.day, s.app, coalesce(reg.n, 0) AS r, coalesce(au.n, 0) AS a, coalesce(ap.n, 0) AS p, coalesce(pa.n, 0) AS m
    FROM spine s
    LEFT JOIN reg ON reg.day = s.day AND reg.app = s.app
    LEFT JOIN au ON au.day = s.day AND au.app = s.app
    LEFT JOIN ap ON ap.day = s.day AND ap.app = s.app
    LEFT JOIN pa ON pa.day = s.day AND pa.app = s.app
)
SELECT day, app AS app_name, CAST(r AS BIGINT) AS register_num, CAST(a AS BIGINT) AS auth_num,
       CAST(p AS BIGINT) AS application_pepolenum, CAST(m AS BIGINT) AS remit_num,
       CAST(CASE WHEN r = 0 THEN 0 ELSE (2000 * a + r) // (2 * r) END AS INTEGER) AS auth_rate,
       CAST(CASE WHEN r = 0 THEN 0 ELSE (2000 * p + r) // (2 * r) END AS INTEGER) AS app_rate,
       CAST(CASE WHEN r = 0 THEN 0 ELSE (2000 * m + r) // (2 * r) END AS INTEGER) AS remit_rate
FROM v ORDER BY day, app
