-- Per day and operator: messages sent, accepted (code 0), failed (other code), no usable reply.
WITH r0 AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, op_id, CASE WHEN json_valid(statu) THEN statu END AS js
    FROM sendmessage_log
), r AS (
    SELECT day, op_id, CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.code') END AS code FROM r0
)
SELECT day, op_id, CAST(count(*) AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE code = '0') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE code IS NOT NULL AND code <> '0') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS unknown
FROM r GROUP BY 1, 2 ORDER BY 1, 2
