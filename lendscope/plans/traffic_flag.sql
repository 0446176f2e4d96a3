-- Per day of June 2024: reports for the verification and the marketing account, and whether any.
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
), days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
), c AS (
    SELECT CAST(report_time AS DATE) AS day, count(*) FILTER (WHERE account = 'verify') AS v,
           count(*) FILTER (WHERE account = 'marketing') AS m
    FROM reports WHERE report_time IS NOT NULL GROUP BY 1
)
SELECT d.day, CAST(coalesce(c.v, 0) AS BIGINT) AS verify_reports, CAST(coalesce(c.m, 0) AS BIGINT) AS marketing_reports,
       coalesce(c.v, 0) > 0 OR coalesce(c.m, 0) > 0 AS has_traffic
FROM days d LEFT JOIN c USING (day) ORDER BY d.day
