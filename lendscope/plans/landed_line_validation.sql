-- Landed lines that cannot be used, with the reason, by file kind.
WITH data AS (
    SELECT line_id, file_name, line_no, line, regexp_replace(line, '^\x{FEFF}', '') AS t
    FROM landed_line WHERE file_kind = 'recipients' AND line_no > 1
), split AS (
    SELECT *, regexp_matches(t, '(?s)^((?:[^",]|"[^"]*")*),(.*)$') AS has,
           regexp_extract(t, '(?s)^((?:[^",]|"[^"]*")*),(.*)$', 1) AS f1, regexp_extract(t, '(?s)^((?:[^",]|"[^"]*")*),(.*)$', 2) AS f2
    FROM data
), fields AS (
    SELECT line_id, file_name, line_no, line, has,
           CASE WHEN has THEN CASE WHEN regexp_matches(f1, '(?s)^".*"$') THEN replace(regexp_extract(f1, '(?s)^"(.*)"$', 1), '""', '"') ELSE f1 END ELSE t END AS phone_raw,
           CASE WHEN has THEN CASE WHEN regexp_matches(f2, '(?s)^".*"$') THEN replace(regexp_extract(f2, '(?s)^"(.*)"$', 1), '""', '"') ELSE f2 END END AS content
    FROM split
), checked AS (
    SELECT *, CASE WHEN regexp_replace(regexp_replace(phone_raw, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(phone_raw, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(phone_raw, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(phone_raw, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone FROM fields
), ruled AS (
    SELECT *, CASE WHEN NOT has THEN 'no_separator'
                   WHEN length(phone_raw) > 50 THEN 'phone_too_long'
                   WHEN length(content) > 512 THEN 'content_too_long'
                   WHEN content = '' THEN 'empty_content'
                   WHEN phone IS NULL OR length(phone) < 10 OR length(phone) > 15 THEN 'bad_phone'
              END AS reason
    FROM checked
), js0 AS (
    SELECT line_id, file_name, file_kind, line_no, CASE WHEN json_valid(line) THEN line END AS j
    FROM landed_line WHERE file_kind IN ('delivery_report', 'inbound')
), js1 AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM js0
), js AS (
    SELECT line_id, file_name, file_kind, line_no,
           CASE WHEN o IS NULL THEN 'bad_json'
                WHEN json_extract_string(o, '$.code') IS DISTINCT FROM '0' THEN 'error_code'
                WHEN json_array_length(json_extract(o, '$.result')) IS NULL
                     OR json_array_length(json_extract(o, '$.result')) = 0 THEN 'empty_result'
           END AS reason
    FROM js1
), rc AS (
    SELECT l.line_id, l.file_name, l.file_kind, l.line_no, r.reason
    FROM landed_line l LEFT JOIN ruled r ON r.line_id = l.line_id
    WHERE l.file_kind = 'recipients'
), other AS (
    SELECT line_id, file_name, file_kind, line_no, 'unknown_kind' AS reason
    FROM landed_line WHERE file_kind NOT IN ('delivery_report', 'inbound', 'recipients')
)
SELECT * FROM (SELECT * FROM js UNION ALL SELECT * FROM rc UNION ALL SELECT * FROM other) WHERE reason IS NOT NULL
