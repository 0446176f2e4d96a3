-- Amount still owed and total owed per instalment in current state.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT id, bill_id, user_id,
       CAST(principal + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END - principal_paid - late_fee_paid AS DECIMAL(38,2)) AS amount_due,
       CAST(principal + interest_paid + CASE WHEN late_fee > 0 THEN late_fee + 20000 ELSE 0 END AS DECIMAL(38,2)) AS total_due
FROM cur
