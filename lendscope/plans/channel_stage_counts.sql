-- Instalments created 2024-04-01 .. 2024-06-30 23:59:59 per channel, product type and stage.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT CASE WHEN a.channel IS NULL OR trim(a.channel) = '' THEN 'none' ELSE lower(trim(a.channel)) END AS channel,
       CAST(CASE WHEN c.stage_num IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_installment,
       CAST(coalesce(c.stage_num, 1) AS INTEGER) AS stage,
       CAST(count(*) AS BIGINT) AS bill_count,
       CAST(count(*) FILTER (WHERE c.finished_at <= c.due_at) AS BIGINT) AS on_time_repay
FROM cur c JOIN user_account a ON a.id = c.user_id
WHERE c.created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND c.created_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
