-- Instalment records failing validation, each with the first rule it breaks.
WITH t AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.id, s.bill_id, s.user_id, s.stage_num, s.principal, s.interest,
               s.late_fee, s.principal_paid, s.interest_paid, s.late_fee_paid, s.overdue_days, s.created_at, s.due_at,
               s.origin_due_at, s.finished_at, s.updated_at) AS copy_no,
           s.bill_id IN (SELECT id FROM bill) AS has_bill
    FROM bill_sub s
), r AS (
    SELECT *, CASE
        WHEN NOT has_bill THEN 'orphan_bill'
        WHEN least(principal, interest, late_fee, principal_paid, interest_paid, late_fee_paid) < 0 THEN 'negative_amount'
        WHEN principal_paid > principal OR interest_paid > interest OR late_fee_paid > late_fee THEN 'overpaid'
        WHEN finished_at < created_at THEN 'finished_before_created'
        WHEN due_at < created_at THEN 'due_before_created'
        WHEN copy_no > 1 THEN 'duplicate_record'
    END AS reason FROM t
)
SELECT id, bill_id, user_id, stage_num, principal, interest, late_fee, principal_paid, interest_paid, late_fee_paid,
       overdue_days, timezone('UTC', created_at) AS created_at, timezone('UTC', due_at) AS due_at,
       timezone('UTC', origin_due_at) AS origin_due_at, timezone('UTC', finished_at) AS finished_at,
       timezone('UTC', updated_at) AS updated_at, reason
FROM r WHERE reason IS NOT NULL
