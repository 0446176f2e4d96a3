-- Day balance chart: one column per supplier (sum of its accounts' latest reading of the day), latest 100 days.
WITH r AS (
    SELECT * , CAST(timezone('UTC', themoment) AS DATE) AS day FROM balance_reading WHERE balance IS NOT NULL
), acct AS (
    SELECT account_id, day, arg_max(supplier, (themoment, created_at, reading_id)) AS supplier,
           arg_max(balance, (themoment, created_at, reading_id)) AS balance
    FROM r GROUP BY 1, 2
), chart AS (
    SELECT day,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_andalas'), 0) AS DECIMAL(38,6)) AS sup_andalas,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_borneo'), 0) AS DECIMAL(38,6)) AS sup_borneo,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_celebes'), 0) AS DECIMAL(38,6)) AS sup_celebes,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_dempo'), 0) AS DECIMAL(38,6)) AS sup_dempo,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_merapi'), 0) AS DECIMAL(38,6)) AS sup_merapi,
           CAST(coalesce(sum(balance) FILTER (WHERE supplier = 'sup_rinjani'), 0) AS DECIMAL(38,6)) AS sup_rinjani
    FROM acct GROUP BY day ORDER BY day DESC LIMIT 100
)
SELECT * FROM chart ORDER BY day
