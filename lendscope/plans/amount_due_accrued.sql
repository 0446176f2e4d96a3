-- Amount owed at 2024-07-01 00:00 with interest charged once the instalment's period has started.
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
