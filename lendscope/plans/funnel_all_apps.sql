-- Registration funnel of June 2024 per day, summed over the apps.
WITH acc AS (
    SELECT id, lower(trim(app_name)) AS app, CAST(timezone('UTC', created_at) AS DATE) AS day
    FROM user_account
    WHERE lower(trim(app_name)) IN ('app_alpha', 'app_beta')
      AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), f AS (
    SELECT a.day, a.app,
           EXISTS (SELECT 1 FROM user_identity i WHERE i.user_id = a.id) AS auth,
           EXISTS (SELECT 1 FROM application p WHERE p.user_id = a.id
                   AND CAST(timezone('UTC', p.created_at) AS DATE) = a.day) AS applied,
           EXISTS (SELECT 1 FROM bill b WHERE b.user_id = a.id
                   AND CAST(timezone('UTC', b.created_at) AS DATE) = a.day) AS paid
    FROM acc a
), g AS (
    SELECT day, app, count(*) AS reg, count(*) FILTER (WHERE auth) AS au,
           count(*) FILTER (WHERE applied) AS ap, count(*) FILTER (WHERE paid) AS pa
    FROM f GROUP BY 1, 2
), spine AS (
    SELECT CAST(d AS DATE) AS day, a.app
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES ('app_alpha'), ('app_beta')) a(app)
), v AS (
    SELECT s.day, s.app, coalesce(reg, 0) AS reg, coalesce(au, 0) AS au, coalesce(ap, 0) AS ap, coalesce(pa, 0) AS pa
    FROM spine s LEFT JOIN g USING (day, app)
), d AS (
    SELECT day, sum(reg) AS reg, sum(au) AS au, sum(ap) AS ap, sum(pa) AS pa FROM v GROUP BY day
)
SELECT day, CAST(reg AS BIGINT) AS register_num, CAST(au AS BIGINT) AS auth_num,
       CAST(ap AS BIGINT) AS application_pepolenum, CAST(pa AS BIGINT) AS remit_num,
       CAST(CASE WHEN reg = 0 THEN 0 ELSE (2000 * au + reg) // (2 * reg) END AS INTEGER) AS auth_rate,
       CAST(CASE WHEN reg = 0 THEN 0 ELSE (2000 * ap + reg) // (2 * reg) END AS INTEGER) AS app_rate,
       CAST(CASE WHEN ap = 0 THEN 0 ELSE (2000 * pa + ap) // (2 * ap) END AS INTEGER) AS remit_rate
FROM d ORDER BY day
