-- Open principal and the part on loans with an instalment over 30 days late, for every mix of four segments.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), open AS (
    SELECT *, max(overdue_days) OVER (PARTITION BY bill_id) > 30 AS late FROM cur WHERE finished_at IS NULL
), r AS (
    SELECT o.bill_id, o.principal - o.principal_paid AS due, o.late,
           coalesce(nullif(lower(trim(b.app_name)), ''), 'none') AS app_name,
           coalesce(nullif(lower(trim(a.channel)), ''), 'none') AS channel,
           CASE b.is_first_success_loan WHEN true THEN 'first' WHEN false THEN 'returning' ELSE 'none' END AS borrower,
           CASE WHEN o.stage_num IS NULL THEN 'single' ELSE 'instalment' END AS product
    FROM open o LEFT JOIN bill b ON b.id = o.bill_id LEFT JOIN user_account a ON a.id = o.user_id
)
SELECT app_name, channel, borrower, product, count(DISTINCT bill_id) AS loans, sum(due) AS outstanding,
       coalesce(sum(due) FILTER (WHERE late), 0) AS at_risk,
       CASE WHEN sum(due) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(due) FILTER (WHERE late), 0) AS DOUBLE) / CAST(sum(due) AS DOUBLE) END AS par
FROM r GROUP BY CUBE (app_name, channel, borrower, product)
