-- Due-date cohort of June 2024 per due day, first-loan flag and the borrower's identity app.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), ident AS (
    SELECT user_id, lower(trim(app_name)) AS app
    FROM user_identity
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
), j AS (
    SELECT c.*, b.is_first_success_loan AS flag, i.app,
           CASE WHEN c.late_fee > 0 THEN c.late_fee + 20000 ELSE 0 END AS l,
           coalesce(c.finished_at <= c.due_at, false) AS on_time
    FROM cur c JOIN bill b ON b.id = c.bill_id JOIN ident i ON i.user_id = c.user_id
    WHERE b.is_first_success_loan IS NOT NULL AND i.app IN ('app_alpha', 'app_beta')
      AND c.due_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND c.due_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), g AS (
    SELECT CAST(timezone('UTC', due_at) AS DATE) AS day, flag, app, count(*) AS bills_due,
           count(*) FILTER (WHERE on_time) AS on_time_count,
           CAST(sum(principal + interest_paid + l) * 100 AS HUGEINT) AS s1,
           CAST(sum(CASE WHEN on_time THEN principal_paid + late_fee_paid + interest_paid ELSE 0 END) * 100 AS HUGEINT) AS s2
    FROM j GROUP BY 1, 2, 3
), spine AS (
    SELECT CAST(d AS DATE) AS day, f.flag, a.app
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES (false), (true)) f(flag) CROSS JOIN (VALUES ('app_alpha'), ('app_beta')) a(app)
), v AS (
    SELECT s.day, s.flag, s.app, coalesce(g.bills_due, 0) AS bills_due, coalesce(g.on_time_count, 0) AS on_time_count,
           coalesce(g.s1 // 1400000, 0) AS all_amount, coalesce(g.s2 // 1400000, 0) AS repay_amount
    FROM spine s LEFT JOIN g ON g.day = s.day AND g.flag = s.flag AND g.app = s.app
)
SELECT day, flag AS is_first_success_loan, app AS app_name, CAST(bills_due AS BIGINT) AS bills_due,
       CAST(on_time_count AS BIGINT) AS on_time_count, CAST(all_amount AS BIGINT) AS all_amount,
       CAST(repay_amount AS BIGINT) AS repay_amount, CAST(bills_due - on_time_count AS BIGINT) AS overdue_count,
       CAST(all_amount - repay_amount AS BIGINT) AS due_amount
FROM v ORDER BY day, flag, app
