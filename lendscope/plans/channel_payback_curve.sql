-- Money lent to and returned by the accounts of each registration month and channel, up to each later month.
WITH u AS (
    SELECT id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
           CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'none' ELSE lower(trim(channel)) END AS channel
    FROM user_account
), g AS (
    SELECT month, channel, count(*) AS accounts FROM u WHERE month < DATE '2024-07-01' GROUP BY 1, 2
), k AS (
    SELECT g.*, CAST(k AS INTEGER) AS months_since,
           timezone('UTC', CAST(g.month AS TIMESTAMP) + to_months(CAST(k + 1 AS INTEGER))) AS upto
    FROM g, generate_series(0, 40) s(k) WHERE g.month + to_months(CAST(k AS INTEGER)) < DATE '2024-07-01'
), money AS (
    SELECT u.month, u.channel, r.created_at, r.amount AS paid_out, 0 AS received
    FROM remittance r JOIN u ON u.id = r.user_id WHERE r.status = 2
    UNION ALL
    SELECT u.month, u.channel, r.created_at, 0, r.amount
    FROM (SELECT DISTINCT * FROM repayment_history WHERE history_type NOT IN (1, 4)) r JOIN u ON u.id = r.user_id
), s AS (
    SELECT k.month, k.channel, k.months_since, k.accounts, coalesce(sum(m.paid_out), 0) AS paid_out,
           coalesce(sum(m.received), 0) AS received
    FROM k LEFT JOIN money m ON m.month = k.month AND m.channel = k.channel AND m.created_at < k.upto
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN paid_out = 0 THEN 0.0 ELSE CAST(received AS DOUBLE) / CAST(paid_out AS DOUBLE) END AS payback
FROM s
