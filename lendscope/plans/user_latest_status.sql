-- Every account with the status of its latest application (-10 when none) and its search label.
WITH latest AS (
    SELECT user_id, status, created_at FROM application
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), s AS (
    SELECT a.id AS user_id, a.mobile_no, a.app_name, coalesce(l.status, -10) AS status, l.created_at
    FROM user_account a LEFT JOIN latest l ON l.user_id = a.id
)
SELECT user_id, mobile_no, app_name, status,
       CASE WHEN status IN (-10, 20) THEN 'not applied' WHEN status IN (0, 10) THEN 'in review'
            WHEN status = 30 THEN 'refused' WHEN status IN (40, 50) THEN 'paying out'
            WHEN status = 60 THEN 'payout failed' WHEN status = 70 THEN 'repaying' WHEN status = 80 THEN 'repaid'
            WHEN status IN (90, 110) THEN 'overdue unpaid' WHEN status IN (100, 120, 130) THEN 'overdue repaid'
       END AS status_label,
       timezone('UTC', created_at) AS latest_application_at
FROM s
