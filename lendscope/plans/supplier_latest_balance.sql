-- Latest non-null balance reading per supplier account.
SELECT account_id, supplier, currency, timezone('UTC', themoment) AS themoment, balance
FROM balance_reading WHERE balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY themoment DESC, created_at DESC, reading_id DESC) = 1
