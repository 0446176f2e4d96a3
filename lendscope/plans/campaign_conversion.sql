-- Per operator and send day: messages, reached accounts, and those applying or funded within 7 days of a message.
WITH m AS (
    SELECT op_id, CAST(timezone('UTC', created_at) AS DATE) AS day, created_at, CASE WHEN regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS k
    FROM sendmessage_log
), acc AS (
    SELECT id, CASE WHEN regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS k FROM user_account
), reach AS (
    SELECT m.op_id, m.day, m.created_at AS t, a.id AS user_id FROM m JOIN acc a ON a.k = m.k
), counts AS (
    SELECT op_id, day, count(*) AS messages FROM m GROUP BY 1, 2
), reached AS (
    SELECT op_id, day, count(DISTINCT user_id) AS n FROM reach GROUP BY 1, 2
), applied AS (
    SELECT r.op_id, r.day, count(DISTINCT r.user_id) AS n
    FROM reach r JOIN application p ON p.user_id = r.user_id
     AND p.created_at > r.t AND p.created_at <= r.t + INTERVAL 7 DAY
    GROUP BY 1, 2
), funded AS (
    SELECT r.op_id, r.day, count(DISTINCT r.user_id) AS n
    FROM reach r JOIN bill b ON b.user_id = r.user_id
     AND b.created_at > r.t AND b.created_at <= r.t + INTERVAL 7 DAY
    GROUP BY 1, 2
)
SELECT c.op_id, c.day, CAST(c.messages AS BIGINT) AS messages, CAST(coalesce(reached.n, 0) AS BIGINT) AS reached_users,
       CAST(coalesce(applied.n, 0) AS BIGINT) AS applied_users, CAST(coalesce(funded.n, 0) AS BIGINT) AS funded_users
FROM counts c
LEFT JOIN reached USING (op_id, day) LEFT JOIN applied USING (op_id, day) LEFT JOIN funded USING (op_id, day)
ORDER BY 1, 2
