-- DPD ratios where overdue means unsettled or settled after the due time.
WITH cur AS (
    SELECT * FROM bill_sub
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), rows AS (
    SELECT CASE WHEN stage_num IS NULL THEN 'single' ELSE 'instalment' END AS app_name,
           CAST(timezone('UTC', due_at) + INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS day,
           CAST(principal * 100 AS HUGEINT) AS p,
           (finished_at IS NULL OR finished_at > due_at) AS od
    FROM cur
), span AS (
    SELECT min(day) AS lo, max(day) AS hi FROM rows
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), spine AS (
    SELECT a.app_name, d.day FROM days d CROSS JOIN (VALUES ('single'), ('instalment')) a(app_name)
), win AS (
    SELECT s.app_name, s.day, w.n,
           coalesce(sum(r.p), 0) AS p_all,
           coalesce(sum(CASE WHEN r.od THEN r.p ELSE 0 END), 0) AS p_over,
           count(r.p) AS n_all,
           count(CASE WHEN r.od THEN 1 END) AS n_over
    FROM spine s
    CROSS JOIN (VALUES (1), (3), (15)) w(n)
    LEFT JOIN rows r ON r.app_name = s.app_name AND r.day > s.day - w.n AND r.day <= s.day
    GROUP BY 1, 2, 3
), ratio AS (
    SELECT app_name, day, n,
           CASE WHEN p_all = 0 THEN 0 ELSE (2000 * p_over + p_all) // (2 * p_all) END / 10.0 AS rate,
           CASE WHEN n_all = 0 THEN 0 ELSE (2000 * n_over + n_all) // (2 * n_all) END / 10.0 AS num
    FROM win
)
SELECT app_name, day,
       CAST(max(CASE WHEN n = 1 THEN rate END) AS DECIMAL(5,1)) AS dpd1_rate,
       CAST(max(CASE WHEN n = 3 THEN rate END) AS DECIMAL(5,1)) AS dpd1_3_rate,
       CAST(max(CASE WHEN n = 15 THEN rate END) AS DECIMAL(5,1)) AS dpd1_15_rate,
       CAST(max(CASE WHEN n = 1 THEN num END) AS DECIMAL(5,1)) AS dpd1_num,
       CAST(max(CASE WHEN n = 3 THEN num END) AS DECIMAL(5,1)) AS dpd1_3_num,
       CAST(max(CASE WHEN n = 15 THEN num END) AS DECIMAL(5,1)) AS dpd1_15_num
FROM ratio
GROUP BY app_name, day
ORDER BY app_name, day
