-- Ten-minute balance snapshot per account: latest non-null reading of each window and the reading count.
WITH r AS (
    SELECT *, to_timestamp(floor(epoch(themoment) / 600) * 600) AS ws FROM balance_reading WHERE balance IS NOT NULL
)
SELECT account_id, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
       timezone('UTC', ws) AS window_start,
       arg_max(balance, (themoment, created_at, reading_id)) AS balance, CAST(count(*) AS BIGINT) AS readings
FROM r GROUP BY account_id, ws
