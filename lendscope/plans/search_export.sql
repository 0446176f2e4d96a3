-- All applications created 2024-06-01 .. 2024-06-30 23:59:59 with status > 60.
SELECT id, user_id, app_name, status, is_human, timezone('UTC', created_at) AS created_at
FROM application
WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND status > 60
