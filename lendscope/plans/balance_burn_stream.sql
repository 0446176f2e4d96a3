-- Accounts that would run dry within ten hours at the burn of an hour, for hours starting every ten minutes.
WITH r AS (
    SELECT *, to_timestamp(floor(epoch(themoment) / 600) * 600) - INTERVAL 10 MINUTE * k AS ws
    FROM balance_reading, range(6) AS t(k) WHERE balance IS NOT NULL
), w AS (
    SELECT account_id, ws, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
           arg_max(balance, (themoment, created_at, reading_id)) AS balance,
           arg_min(balance, (themoment, created_at, reading_id)) AS first_balance
    FROM r WHERE created_at <= ws + INTERVAL 70 MINUTE GROUP BY account_id, ws
)
SELECT account_id, supplier, timezone('UTC', ws) AS window_start, balance, first_balance - balance AS burn
FROM w WHERE first_balance - balance > 0 AND (first_balance - balance) * 10 > balance
