-- Unsettled overdue instalments per product and days-past-due bucket.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT CASE WHEN stage_num IS NULL THEN 'single' ELSE 'instalment' END AS product,
       CASE WHEN overdue_days <= 3 THEN '1-3' WHEN overdue_days <= 15 THEN '4-15' WHEN overdue_days <= 30 THEN '16-30'
            WHEN overdue_days <= 90 THEN '31-90' ELSE '90+' END AS dpd_bucket,
       count(*) AS instalments,
       CAST(sum(principal - principal_paid) AS DECIMAL(38,2)) AS principal_outstanding,
       CAST(sum(principal + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END - principal_paid - late_fee_paid)
            AS DECIMAL(38,2)) AS amount_due
FROM cur WHERE finished_at IS NULL AND overdue_days > 0
GROUP BY 1, 2 ORDER BY 1, 2
