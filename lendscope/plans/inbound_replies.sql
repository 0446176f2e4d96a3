-- Inbound replies flattened to one row per reply, with parsed time and normalised phone.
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
)
SELECT file_name, line_no, element_no, r.destcode AS destcode,
       timezone('UTC', make_timestamp(TRY_CAST(r.moTime AS BIGINT) * 1000)::TIMESTAMPTZ) AS mo_time,
       CASE WHEN regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g') = '' THEN NULL WHEN starts_with(regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') ELSE '62' || regexp_replace(regexp_replace(regexp_replace(r.mobile, '\+86', '', 'g'), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS mobile, r.msg AS msg
FROM e
