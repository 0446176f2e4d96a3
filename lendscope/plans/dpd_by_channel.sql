-- DPD ratios of 2024-06-30 per borrower acquisition channel.
WITH cur AS (
    SELECT * FROM bill_sub
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), rows AS (
    SELECT CASE WHEN a.channel IS NULL OR trim(a.channel) = '' THEN 'none' ELSE lower(trim(a.channel)) END AS channel,
           DATE '2024-06-30' - CAST(timezone('UTC', c.due_at) + INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS age,
           CAST(c.principal * 100 AS HUGEINT) AS p,
           c.overdue_days > 0 AS od
    FROM cur c JOIN user_account a ON a.id = c.user_id
), win AS (
    SELECT channel, w.n,
           coalesce(sum(CASE WHEN age < w.n THEN p END), 0) AS p_all,
           coalesce(sum(CASE WHEN age < w.n AND od THEN p END), 0) AS p_over,
           count(CASE WHEN age < w.n THEN 1 END) AS n_all,
           count(CASE WHEN age < w.n AND od THEN 1 END) AS n_over
    FROM rows CROSS JOIN (VALUES (1), (3), (15)) w(n)
    WHERE age BETWEEN 0 AND 14
    GROUP BY 1, 2
), ratio AS (
    SELECT channel, n,
           CASE WHEN p_all = 0 THEN 0 ELSE (2000 * p_over + p_all) // (2 * p_all) END / 10.0 AS rate,
           CASE WHEN n_all = 0 THEN 0 ELSE (2000 * n_over + n_all) // (2 * n_all) END / 10.0 AS num
    FROM win
)
SELECT channel,
       CAST(max(CASE WHEN n = 1 THEN rate END) AS DECIMAL(5,1)) AS dpd1_rate,
       CAST(max(CASE WHEN n = 3 THEN rate END) AS DECIMAL(5,1)) AS dpd1_3_rate,
       CAST(max(CASE WHEN n = 15 THEN rate END) AS DECIMAL(5,1)) AS dpd1_15_rate,
       CAST(max(CASE WHEN n = 1 THEN num END) AS DECIMAL(5,1)) AS dpd1_num,
       CAST(max(CASE WHEN n = 3 THEN num END) AS DECIMAL(5,1)) AS dpd1_3_num,
       CAST(max(CASE WHEN n = 15 THEN num END) AS DECIMAL(5,1)) AS dpd1_15_num
FROM ratio GROUP BY channel ORDER BY channel
