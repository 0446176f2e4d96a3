-- Accounts whose day-over-day burn times ten exceeds the day's balance.
WITH r AS (
    SELECT *, CAST(timezone('UTC', themoment) AS DATE) AS day FROM balance_reading WHERE balance IS NOT NULL
), d AS (
    SELECT account_id, day, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
           arg_max(balance, (themoment, created_at, reading_id)) AS balance
    FROM r GROUP BY 1, 2
)
SELECT t.account_id, t.supplier, t.day, t.balance, y.balance AS prev_balance,
       CAST(y.balance - t.balance AS DECIMAL(18,6)) AS burn
FROM d t JOIN d y ON y.account_id = t.account_id AND y.day = t.day - 1
WHERE (y.balance - t.balance) * 10 > t.balance
