-- Per month and operator: messaged accounts that applied in the next month, against comparable ones without a message.
WITH owner AS (
    SELECT id AS user_id, timezone('UTC', created_at) AS created_at,
           CASE WHEN regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g') = '' THEN NULL
                WHEN starts_with(regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '')
                ELSE '62' || regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone
    FROM user_account
), sent AS (
    SELECT DISTINCT op_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
           CASE WHEN regexp_replace(replace(phone_number, '+86', ''), '[^0-9]', '', 'g') = '' THEN NULL
                WHEN starts_with(regexp_replace(regexp_replace(replace(phone_number, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(replace(phone_number, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '')
                ELSE '62' || regexp_replace(regexp_replace(replace(phone_number, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone
    FROM sendmessage_log
), reached AS (
    SELECT DISTINCT month, op_id, user_id FROM sent JOIN owner USING (phone)
), month AS (
    SELECT CAST(unnest(generate_series(DATE '2023-08-01', DATE '2024-05-01', INTERVAL 1 MONTH)) AS DATE) AS month
), applied AS (
    SELECT user_id, timezone('UTC', created_at) AS t FROM application
), member AS (
    SELECT m.month, o.user_id, date_diff('month', o.created_at, m.month) AS age,
           least(2, count(a.t) FILTER (a.t < m.month)) AS earlier,
           count(a.t) FILTER (a.t >= m.month + INTERVAL 1 MONTH AND a.t < m.month + INTERVAL 2 MONTH) > 0 AS responds
    FROM month m JOIN owner o ON o.created_at < m.month LEFT JOIN applied a ON a.user_id = o.user_id
    GROUP BY m.month, o.user_id, o.created_at
), unmessaged AS (
    SELECT month, age, earlier, avg(CAST(responds AS INT)) AS rate
    FROM member ANTI JOIN reached USING (month, user_id)
    GROUP BY month, age, earlier
)
SELECT month, op_id, count(*) AS messaged, count(*) FILTER (responds) AS responded, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN count(*) FILTER (responds) / sum(rate) END AS lift
FROM member JOIN reached USING (month, user_id) JOIN unmessaged USING (month, age, earlier)
GROUP BY month, op_id
