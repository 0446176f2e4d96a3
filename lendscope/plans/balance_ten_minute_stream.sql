-- Ten-minute balance per account from readings stored at most 10 minutes after their window ends.
WITH r AS (
    SELECT *, to_timestamp(floor(epoch(themoment) / 600) * 600) AS ws FROM balance_reading
    WHERE balance IS NOT NULL
), ok AS (
    SELECT * FROM r WHERE created_at <= ws + INTERVAL 20 MINUTE
)
SELECT account_id, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
       timezone('UTC', ws) AS window_start,
       arg_max(balance, (themoment, created_at, reading_id)) AS balance, CAST(count(*) AS BIGINT) AS readings
FROM ok GROUP BY account_id, ws
