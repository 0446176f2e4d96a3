-- Daily cash flow of June 2024: payouts, repayments and overdue amounts by day, zero days filled.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
), remit AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n, sum(amount) AS amt
    FROM remittance
    WHERE status = 2 AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1
), repay AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n, sum(amount) AS amt
    FROM (SELECT DISTINCT * FROM repayment_history)
    WHERE history_type NOT IN (1, 4)
      AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1
), cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), due AS (
    SELECT CAST(timezone('UTC', due_at) AS DATE) AS day, count(*) AS n,
           sum(principal + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END - principal_paid - late_fee_paid) AS amt
    FROM cur
    WHERE overdue_days > 0 AND due_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND due_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1
)
SELECT d.day,
       CAST(coalesce(remit.n, 0) AS BIGINT) AS remit_num, CAST(coalesce(remit.amt, 0) AS DECIMAL(38,2)) AS remit_amount,
       CAST(coalesce(repay.n, 0) AS BIGINT) AS repay_num, CAST(coalesce(repay.amt, 0) AS DECIMAL(38,2)) AS repay_amount,
       CAST(coalesce(due.n, 0) AS BIGINT) AS due_num, CAST(coalesce(due.amt, 0) AS DECIMAL(38,2)) AS due_amount
FROM days d LEFT JOIN remit USING (day) LEFT JOIN repay USING (day) LEFT JOIN due USING (day)
ORDER BY d.day
