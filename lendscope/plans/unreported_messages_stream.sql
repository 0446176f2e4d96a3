-- Accepted messages without a delivery report landed in the 24 hours after they were sent.
WITH reports AS (
    SELECT landed_at, json_extract_string(r, '$.msgid') AS msgid FROM (
        SELECT landed_at, unnest(CAST(json_extract(line, '$.result') AS JSON[])) AS r FROM landed_line
        WHERE file_kind = 'delivery_report' AND json_valid(line) AND json_type(line) = 'OBJECT'
          AND json_extract_string(line, '$.code') = '0')
), sends AS (
    SELECT *, json_extract_string(CASE WHEN json_valid(statu) THEN statu END, '$.msgId') AS msg_id
    FROM sendmessage_log WHERE json_extract_string(CASE WHEN json_valid(statu) THEN statu END, '$.code') = '0'
)
SELECT id, op_id, phone_number, msg_id, timezone('UTC', created_at) AS created_at FROM sends s
WHERE msg_id <> '' AND NOT EXISTS (
    SELECT 1 FROM reports r WHERE r.msgid = s.msg_id AND r.landed_at BETWEEN s.created_at AND s.created_at + INTERVAL 24 HOUR)
