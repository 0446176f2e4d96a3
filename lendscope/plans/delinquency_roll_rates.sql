-- Open principal by its state at the start of each month and of the next.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), m AS (
    SELECT CAST(d AS DATE) AS month, timezone('UTC', d) AS m0, timezone('UTC', d + INTERVAL 1 MONTH) AS m1
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) g(d)
), j AS (
    SELECT m.month, c.principal, c.finished_at <= m.m1 AS settled,
           ceil((epoch_us(m.m0) - epoch_us(c.due_at)) / 86400000000.0) AS d0,
           ceil((epoch_us(m.m1) - epoch_us(c.due_at)) / 86400000000.0) AS d1
    FROM cur c JOIN m ON c.created_at < m.m0 AND (c.finished_at IS NULL OR c.finished_at > m.m0)
), s AS (
    SELECT month, principal,
           CASE WHEN d0 < 1 THEN 'not_due' WHEN d0 <= 3 THEN '1-3' WHEN d0 <= 15 THEN '4-15' WHEN d0 <= 30 THEN '16-30'
                ELSE '31+' END AS from_state,
           CASE WHEN settled THEN 'settled' WHEN d1 < 1 THEN 'not_due' WHEN d1 <= 3 THEN '1-3' WHEN d1 <= 15 THEN '4-15'
                WHEN d1 <= 30 THEN '16-30' ELSE '31+' END AS to_state
    FROM j
), g AS (
    SELECT month, from_state, to_state, count(*) AS instalments, sum(principal) AS principal FROM s GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(principal) OVER w = 0 THEN 0.0
               ELSE CAST(principal AS DOUBLE) / CAST(sum(principal) OVER w AS DOUBLE) END AS share
FROM g WINDOW w AS (PARTITION BY month, from_state)
