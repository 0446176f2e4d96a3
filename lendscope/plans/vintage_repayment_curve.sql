-- Per payout month and months since: principal settled before the end of that month as a share of the vintage.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), r AS (
    SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS vintage, principal, principal_paid,
           timezone('UTC', finished_at) AS fin
    FROM cur
), v AS (
    SELECT vintage, sum(principal) AS total FROM r GROUP BY 1
), k AS (
    SELECT v.vintage, v.total, CAST(g.k AS INTEGER) AS months_since
    FROM v, generate_series(0, date_diff('month', v.vintage, DATE '2024-06-01')) g(k)
    WHERE v.vintage <= DATE '2024-06-01'
)
SELECT k.vintage, k.months_since, CAST(k.total AS DECIMAL(38,2)) AS principal_total,
       CAST(coalesce((SELECT sum(r.principal_paid) FROM r WHERE r.vintage = k.vintage
                      AND r.fin < CAST(k.vintage + to_months(k.months_since + 1) AS TIMESTAMP)), 0) AS DECIMAL(38,2)) AS principal_repaid,
       CASE WHEN k.total = 0 THEN 0.0 ELSE
            CAST(coalesce((SELECT sum(r.principal_paid) FROM r WHERE r.vintage = k.vintage
                      AND r.fin < CAST(k.vintage + to_months(k.months_since + 1) AS TIMESTAMP)), 0) AS DOUBLE) / CAST(k.total AS DOUBLE)
       END AS repaid_share
FROM k
