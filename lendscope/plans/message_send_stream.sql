-- Messages per operator in ten-minute windows, and how many went to the seed number.
SELECT op_id, timezone('UTC', to_timestamp(floor(epoch(created_at) / 600) * 600)) AS window_start,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE phone_number = '628000000001') AS BIGINT) AS seed_messages
FROM sendmessage_log GROUP BY 1, 2
