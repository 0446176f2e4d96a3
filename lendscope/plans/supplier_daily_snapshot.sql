-- Each account's latest non-null reading of each UTC day before 2024-07-01.
WITH r AS (
    SELECT *, CAST(timezone('UTC', themoment) AS DATE) AS day FROM balance_reading
    WHERE balance IS NOT NULL AND themoment < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), d AS (
    SELECT account_id, day, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
           arg_max(balance, (themoment, created_at, reading_id)) AS balance
    FROM r GROUP BY 1, 2
)
SELECT account_id, supplier, day, supplier || ',' || CAST(account_id AS VARCHAR) || ',' || strftime(day, '%Y-%m-%d') AS supplier_day,
       balance
FROM d
