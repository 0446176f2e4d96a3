-- Valid recipient lines with normalised phones; repeats of (phone, content) in a file keep the first line.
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
)
SELECT file_name, line_no, phone, content FROM ruled WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, phone, content ORDER BY line_no) = 1
