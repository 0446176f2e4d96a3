-- Matching applications (June 2024, status > 60) per day of creation and app name.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, app_name, count(*) AS count
FROM application
WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND status > 60
GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
