-- Creation time decoded from each message id and its drift from the stored creation time.
SELECT id, timezone('UTC', make_timestamp(((id >> 22) + 1142974214000) * 1000)::TIMESTAMPTZ) AS id_time,
       timezone('UTC', created_at) AS created_at,
       CAST(((id >> 22) + 1142974214000) - epoch_ms(created_at) AS BIGINT) AS drift_ms
FROM sendmessage_log
