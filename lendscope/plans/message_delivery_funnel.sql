-- Per operator and send day: sent, accepted, reported back and delivered messages, with delivery rate.
WITH lines AS (
    SELECT * FROM landed_line
    WHERE file_kind = 'delivery_report' AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_extract_string(line, '$.code') = '0'
), elems AS (
    SELECT l.file_name, l.line_no, l.line_id, l.landed_at,
           json_extract_string(l.line, '$.account') AS account, json_extract_string(l.line, '$.operator') AS operator,
           unnest(from_json(json_extract(l.line, '$.result'),
                  '[{"batchSeq":"VARCHAR","mobile":"VARCHAR","msgid":"VARCHAR","reportTime":"VARCHAR","status":"VARCHAR"}]')) AS r
    FROM lines l
), flat AS (
    SELECT file_name, line_no, line_id, landed_at, account, operator, r.batchSeq AS batch_seq, r.mobile AS mobile,
           r.msgid AS msgid, r.reportTime AS rt, r.status AS status,
           try_strptime(r.reportTime, '%y%m%d%H%M') AS report_time
    FROM elems
), reports AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY msgid, status, rt ORDER BY landed_at, line_id) = 1
), sends0 AS (
    SELECT op_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
           CASE WHEN json_valid(statu) THEN statu END AS js
    FROM sendmessage_log
), sends AS (
    SELECT op_id, day,
           CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.code') END AS code,
           CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.msgId') END AS mid
    FROM sends0
), per_msg AS (
    SELECT msgid, bool_or(status = 'DELIVRD') AS delivered FROM reports GROUP BY 1
), j AS (
    SELECT s.op_id, s.day, coalesce(s.code = '0', false) AS accepted,
           p.msgid IS NOT NULL AS reported, coalesce(p.delivered, false) AS delivered
    FROM sends s LEFT JOIN per_msg p ON s.code = '0' AND s.mid <> '' AND p.msgid = s.mid
)
SELECT op_id, day, count(*) AS sent, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE reported) AS reported, count(*) FILTER (WHERE delivered) AS delivered,
       CASE WHEN count(*) FILTER (WHERE accepted) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE delivered) / count(*) FILTER (WHERE accepted) END AS delivery_rate
FROM j GROUP BY 1, 2 ORDER BY 1, 2
