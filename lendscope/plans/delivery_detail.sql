-- Delivery reports of each account and day, newest first, in pages of 50.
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
), timed AS (
    SELECT *, CAST(report_time AS DATE) AS day FROM reports WHERE report_time IS NOT NULL
)
SELECT account, day,
       CAST((row_number() OVER (PARTITION BY account, day
             ORDER BY report_time DESC, msgid NULLS LAST, status NULLS LAST) - 1) // 50 + 1 AS INTEGER) AS page,
       count(*) OVER (PARTITION BY account, day) AS total_count, msgid, mobile, operator, status, report_time
FROM timed
