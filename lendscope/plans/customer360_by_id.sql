-- Customer-360 per account: identity time, last login, application count and latest status label.
WITH ident AS (SELECT user_id, min(created_at) AS t FROM user_identity GROUP BY 1),
lg AS (SELECT user_id, max(updated_at) AS t FROM login_log WHERE user_id IS NOT NULL GROUP BY 1),
ap AS (SELECT user_id, count(*) AS n, arg_max(status, (created_at, id)) AS st FROM application GROUP BY 1)
SELECT a.id AS user_id, a.mobile_no, a.app_name, timezone('UTC', a.created_at) AS created_at, a.is_app_frozen,
       a.credit_max, timezone('UTC', ident.t) AS identity_at, timezone('UTC', lg.t) AS last_login_at,
       CAST(coalesce(ap.n, 0) AS BIGINT) AS application_times, ap.st AS latest_status,
       CASE WHEN ap.st = 20 THEN 'not applied' WHEN ap.st IN (0, 10) THEN 'in review'
            WHEN ap.st = 30 THEN 'refused' WHEN ap.st IN (40, 50) THEN 'paying out'
            WHEN ap.st = 60 THEN 'payout failed' WHEN ap.st = 70 THEN 'repaying' WHEN ap.st = 80 THEN 'repaid'
            WHEN ap.st IN (90, 110) THEN 'overdue unpaid' WHEN ap.st IN (100, 120, 130) THEN 'overdue repaid'
       END AS status_label
FROM user_account a
LEFT JOIN ident ON ident.user_id = a.id LEFT JOIN lg ON lg.user_id = a.id LEFT JOIN ap ON ap.user_id = a.id
