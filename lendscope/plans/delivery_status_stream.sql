-- Hourly delivery-status counts of distinct reports landed at most 24 hours after their hour ends.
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
),
ok AS (
    SELECT *, date_trunc('hour', report_time) AS ws FROM flat
    WHERE report_time IS NOT NULL
      AND timezone('UTC', landed_at) <= date_trunc('hour', report_time) + INTERVAL 25 HOUR
), reports AS (
    SELECT DISTINCT msgid, status, rt, ws FROM ok
)
SELECT ws AS window_start, status, CAST(count(*) AS BIGINT) AS reports FROM reports GROUP BY 1, 2
