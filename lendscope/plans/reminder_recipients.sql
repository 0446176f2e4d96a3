-- One reminder per phone about open instalments due from 2024-07-01 to 2024-07-03.
WITH replies AS (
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
), owed AS (
    WITH cur AS (
        SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
    ), t AS (
        SELECT *,
               CAST(trunc((epoch_us(origin_due_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS whole_days,
               coalesce(stage_num, 1) AS s,
               epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') AS at_us
        FROM cur
    ), a AS (
        SELECT *,
               CASE WHEN finished_at IS NOT NULL THEN interest_paid
                    WHEN CAST(s AS HUGEINT) * (at_us - epoch_us(origin_due_at)) + CAST(whole_days AS HUGEINT) * 86400000000 > 0 THEN interest
                    ELSE 0 END AS acc
        FROM t
    )
    SELECT id, bill_id, user_id, CAST(acc AS DECIMAL(18,2)) AS accrued_interest,
           CAST(principal + acc + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END - principal_paid - late_fee_paid - interest_paid AS DECIMAL(38,2)) AS amount_due
    FROM a
), current AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), owner AS (
    SELECT id AS user_id, CASE WHEN regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g') = '' THEN NULL
                WHEN starts_with(regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', ''), '62') THEN regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '')
                ELSE '62' || regexp_replace(regexp_replace(replace(mobile_no, '+86', ''), '[^0-9]', '', 'g'), '^(62)?0*', '') END AS phone
    FROM user_account
), stopped AS (
    SELECT mobile AS phone FROM replies
    WHERE regexp_full_match(lower(msg), '\s*(stop|berhenti)\s*') AND mobile <> '62'
      AND (mo_time IS NULL OR mo_time < TIMESTAMPTZ '2024-07-01 00:00:00+00')
), reminder AS (
    SELECT phone, count(*) AS instalments, min(due_at) AS first_due_at, CAST(sum(amount_due) AS DECIMAL(38,2)) AS amount_due
    FROM current JOIN owed USING (id) JOIN owner ON owner.user_id = current.user_id
    WHERE finished_at IS NULL AND due_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND due_at < TIMESTAMPTZ '2024-07-04 00:00:00+00'
      AND length(phone) BETWEEN 10 AND 15 AND phone NOT IN (SELECT phone FROM stopped WHERE phone IS NOT NULL)
    GROUP BY phone
)
SELECT phone, instalments, first_due_at, amount_due,
       'Tagihan Anda sebesar Rp ' || format('{:,}', CAST(trunc(amount_due) AS BIGINT)) || right(CAST(amount_due AS VARCHAR), 3)
       || ' jatuh tempo mulai ' || strftime(timezone('UTC', first_due_at), '%Y-%m-%d')
       || '. Abaikan jika sudah dibayar. Balas STOP untuk berhenti.' AS content
FROM reminder
WHERE amount_due > 0
