-- Every profile registered 2024-01-01 .. 2024-06-30 23:59:59 in the 'overdue' status group, unpaged.
WITH logins AS (
    SELECT CASE WHEN regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS k, updated_at FROM login_log
), profile AS (
    SELECT a.id AS userid, a.mobile_no, timezone('UTC', a.created_at) AS created_at, a.is_app_frozen AS is_frozen,
           (SELECT timezone('UTC', min(i.created_at)) FROM user_identity i WHERE i.user_id = a.id) AS authentication_at,
           CAST(coalesce(a.credit_max, 0) AS DECIMAL(18,2)) AS authentication_money,
           (SELECT timezone('UTC', max(l.updated_at)) FROM logins l WHERE l.k = CASE WHEN regexp_replace(regexp_replace(a.mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(a.mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(a.mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(a.mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END) AS active_at,
           p.n AS application_times, timezone('UTC', p.created) AS created, p.st AS status
    FROM user_account a
    JOIN (SELECT user_id, count(*) AS n, max(created_at) AS created, arg_max(status, (created_at, id)) AS st
          FROM application WHERE status <> 20 GROUP BY 1) p ON p.user_id = a.id
), m AS (
    SELECT * FROM profile
    WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at <= TIMESTAMP '2024-06-30 23:59:59'
      AND status IN (90, 100, 110)
)
SELECT userid, mobile_no, created_at, is_frozen, authentication_at, authentication_money, active_at,
       CAST(application_times AS BIGINT) AS application_times, created, status,
       CASE status WHEN 90 THEN 'overdue' WHEN 100 THEN 'overdue repaid' WHEN 110 THEN 'bad debt' END AS status_label
FROM m
