-- Paging figures of the default send-log search (page 1 of 20 rows).
WITH t AS (
    SELECT count(*) AS n FROM sendmessage_log
    WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND contains(lower(content), 'jatuh tempo')
)
SELECT CAST(n AS BIGINT) AS total_count, CAST((greatest(n, 1) - 1) // 20 + 1 AS BIGINT) AS total_page,
       CAST(1 AS INTEGER) AS page, CAST(20 AS INTEGER) AS page_size, CAST(least(n, 20) AS BIGINT) AS rows_on_page
FROM t
