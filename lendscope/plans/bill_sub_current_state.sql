-- One row per instalment id: its version with the greatest updated_at.
SELECT id, bill_id, user_id, stage_num, principal, interest, late_fee, principal_paid, interest_paid, late_fee_paid,
       overdue_days, timezone('UTC', created_at) AS created_at, timezone('UTC', due_at) AS due_at,
       timezone('UTC', origin_due_at) AS origin_due_at, timezone('UTC', finished_at) AS finished_at,
       timezone('UTC', updated_at) AS updated_at
FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
