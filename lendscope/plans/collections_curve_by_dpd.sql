-- Principal overdue and recovered per month and days-past-due bucket.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), m AS (
    SELECT CAST(d AS DATE) AS month, timezone('UTC', d) AS m0, timezone('UTC', d + INTERVAL 1 MONTH) AS m1
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) g(d)
), b AS (
    SELECT * FROM (VALUES ('1-3', 0, 72), ('4-15', 72, 360), ('16-30', 360, 720), ('31+', 720, 10000000)) v(bucket, lo, hi)
), j AS (
    SELECT m.month, b.bucket, c.principal, c.principal_paid,
           c.finished_at >= m.m0 AND c.finished_at < m.m1 AND c.finished_at > c.due_at + to_hours(b.lo)
               AND c.finished_at <= c.due_at + to_hours(b.hi) AS recovered
    FROM cur c, m, b
    WHERE c.due_at + to_hours(b.lo) < m.m1 - INTERVAL 1 MICROSECOND
      AND least(c.due_at + to_hours(b.hi), coalesce(c.finished_at, TIMESTAMPTZ '3000-01-01 00:00:00+00')) >= m.m0
      AND coalesce(c.finished_at, TIMESTAMPTZ '3000-01-01 00:00:00+00') > c.due_at + to_hours(b.lo)
)
SELECT month, bucket, sum(principal) AS overdue_principal,
       sum(CASE WHEN recovered THEN principal_paid ELSE 0 END) AS recovered_principal,
       CASE WHEN sum(principal) = 0 THEN 0.0
            ELSE CAST(sum(CASE WHEN recovered THEN principal_paid ELSE 0 END) AS DOUBLE) / CAST(sum(principal) AS DOUBLE)
       END AS recovered_share
FROM j GROUP BY 1, 2
