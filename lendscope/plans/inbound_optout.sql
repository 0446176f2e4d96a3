-- Accounts whose phone asked to stop after a message, per operator and month.
WITH l0 AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS j
    FROM landed_line WHERE file_kind = 'inbound'
), l AS (
    SELECT file_name, line_no, j FROM l0
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.code') = '0'
), arr AS (
    SELECT file_name, line_no,
           from_json(json_extract(j, '$.result'),
                     '[{"destcode":"VARCHAR","moTime":"VARCHAR","mobile":"VARCHAR","msg":"VARCHAR"}]') AS a
    FROM l
), e AS (
    SELECT file_name, line_no, CAST(i AS INTEGER) AS element_no, a[i] AS r
    FROM arr, generate_series(1, len(a)) g(i)
), replies AS (
    SELECT timezone('UTC', make_timestamp(TRY_CAST(r.moTime AS BIGINT) * 1000)::TIMESTAMPTZ) AS t, r.msg AS msg,
           CASE WHEN regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone
    FROM e
), asks AS (
    SELECT phone, t FROM replies
    WHERE regexp_full_match(lower(msg), '\s*(stop|berhenti)\s*') AND phone <> '62' AND t IS NOT NULL
), sends AS (
    SELECT phone, sent_at, arg_max(op_id, id) AS op_id
    FROM (SELECT CASE WHEN regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(phone_number, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone, timezone('UTC', created_at) AS sent_at, op_id, id
          FROM sendmessage_log)
    GROUP BY 1, 2
), owners AS (
    SELECT id AS user_id, CASE WHEN regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(mobile_no, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone
    FROM user_account
)
SELECT s.op_id, CAST(date_trunc('month', a.t) AS DATE) AS month, o.user_id, a.phone, min(a.t) AS first_stop_at
FROM asks a ASOF JOIN sends s ON a.phone = s.phone AND a.t >= s.sent_at JOIN owners o ON o.phone = a.phone
GROUP BY 1, 2, 3, 4
