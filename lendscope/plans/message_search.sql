-- First page (20) of June 2024 messages containing 'jatuh tempo' (any case), newest first, with totals.
WITH m AS (
    SELECT * FROM sendmessage_log
    WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND contains(lower(content), 'jatuh tempo')
), t AS (SELECT count(*) AS n FROM m)
SELECT id, phone_number, content, statu, op_id, timezone('UTC', created_at) AS created_at,
       t.n AS total_count, CAST((greatest(t.n, 1) - 1) // 20 + 1 AS BIGINT) AS total_page
FROM m, t ORDER BY created_at DESC, id DESC LIMIT 20
