-- For each user's latest loan: all of the user's instalments in current state, flagged current for that loan.
WITH req AS (
    SELECT user_id AS request_user_id, id AS request_bill_id FROM bill
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT r.request_user_id, r.request_bill_id, c.id, c.bill_id, c.stage_num, c.principal, c.interest, c.late_fee,
       c.principal_paid, c.interest_paid, c.late_fee_paid, c.overdue_days, timezone('UTC', c.due_at) AS due_at,
       timezone('UTC', c.finished_at) AS finished_at, c.bill_id = r.request_bill_id AS is_current
FROM req r JOIN cur c ON c.user_id = r.request_user_id
