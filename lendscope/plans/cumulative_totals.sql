-- Running totals of money paid out, repaid and still owed up to the end of each day from 2023-07-01 to 2024-06-30.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
), r AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(amount) AS amt FROM remittance GROUP BY 1
), p AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(amount) AS amt
    FROM (SELECT DISTINCT * FROM repayment_history) GROUP BY 1
), cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), c AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
           sum(principal + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END - principal_paid - late_fee_paid) AS amt
    FROM cur GROUP BY 1
)
SELECT d.day,
       CAST(coalesce((SELECT sum(amt) FROM r WHERE r.day <= d.day), 0) AS DECIMAL(38,2)) AS sum_remit_amount,
       CAST(coalesce((SELECT sum(amt) FROM p WHERE p.day <= d.day), 0) AS DECIMAL(38,2)) AS sum_repay_amount,
       CAST(coalesce((SELECT sum(amt) FROM c WHERE c.day <= d.day), 0) AS DECIMAL(38,2)) AS sum_due_amount
FROM days d ORDER BY d.day
