-- Collections recovery of June 2024 per settlement day and first-loan flag, against the cohort's unpaid amount.
WITH cohort AS (
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), j AS (
    SELECT c.*, b.is_first_success_loan AS flag,
           CASE WHEN c.late_fee > 0 THEN c.late_fee + 20000 ELSE 0 END AS l,
           coalesce(c.finished_at <= c.due_at, false) AS on_time
    FROM cur c JOIN bill b ON b.id = c.bill_id
    WHERE b.is_first_success_loan IS NOT NULL
      AND c.due_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND c.due_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), g AS (
    SELECT CAST(timezone('UTC', due_at) AS DATE) AS day, flag, count(*) AS bills_due,
           count(*) FILTER (WHERE on_time) AS on_time_count,
           CAST(sum(principal + interest_paid + l) * 100 AS HUGEINT) AS s1,
           CAST(sum(CASE WHEN on_time THEN principal_paid + late_fee_paid + interest_paid ELSE 0 END) * 100 AS HUGEINT) AS s2
    FROM j GROUP BY 1, 2
), spine AS (
    SELECT CAST(d AS DATE) AS day, f.flag
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES (false), (true)) f(flag)
), v AS (
    SELECT s.day, s.flag, coalesce(g.bills_due, 0) AS bills_due, coalesce(g.on_time_count, 0) AS on_time_count,
           coalesce(g.s1 // 1400000, 0) AS all_amount, coalesce(g.s2 // 1400000, 0) AS repay_amount
    FROM spine s LEFT JOIN g ON g.day = s.day AND g.flag = s.flag
)
SELECT day, flag AS is_first_success_loan, CAST(bills_due AS BIGINT) AS bills_due,
       CAST(on_time_count AS BIGINT) AS on_time_count, CAST(all_amount AS BIGINT) AS all_amount,
       CAST(repay_amount AS BIGINT) AS repay_amount, CAST(bills_due - on_time_count AS BIGINT) AS overdue_count,
       CAST(all_amount - repay_amount AS BIGINT) AS due_amount
FROM v
), cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), rec AS (
    SELECT CAST(timezone('UTC', c.finished_at) AS DATE) AS day, b.is_first_success_loan AS flag, count(*) AS n,
           sum(CAST((c.principal_paid + c.late_fee_paid + c.interest_paid) * 100 AS HUGEINT) // 1400000) AS amt
    FROM cur c JOIN bill b ON b.id = c.bill_id
    WHERE b.is_first_success_loan IS NOT NULL AND c.overdue_days > 0
      AND c.finished_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND c.finished_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1, 2
)
SELECT k.day, k.is_first_success_loan, k.overdue_count, k.due_amount,
       CAST(coalesce(rec.n, 0) AS BIGINT) AS bomber_num,
       CAST(coalesce(rec.amt, 0) AS BIGINT) AS bomber_repay_amount,
       CAST(CASE WHEN k.due_amount = 0 THEN 0
                 ELSE (2000 * coalesce(rec.amt, 0) + k.due_amount) // (2 * k.due_amount) / 1000.0 END AS DOUBLE) AS comeback_money_rate
FROM cohort k LEFT JOIN rec ON rec.day = k.day AND rec.flag = k.is_first_success_loan
ORDER BY k.day, k.is_first_success_loan
