-- Repayment rows of June 2024 with history type 1 or 4 (left out of cash flow), per day and type.
WITH spine AS (
    SELECT CAST(d AS DATE) AS day, t.history_type
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
    CROSS JOIN (VALUES (1), (4)) t(history_type)
), r AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, history_type, count(*) AS n, sum(amount) AS amt
    FROM (SELECT DISTINCT * FROM repayment_history)
    WHERE history_type IN (1, 4)
      AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1, 2
)
SELECT s.day, CAST(s.history_type AS INTEGER) AS history_type, CAST(coalesce(r.n, 0) AS BIGINT) AS rows,
       CAST(coalesce(r.amt, 0) AS DECIMAL(38,2)) AS amount
FROM spine s LEFT JOIN r USING (day, history_type)
ORDER BY 1, 2
