-- Open overdue instalments per current collector and borrower.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), a AS (
    SELECT bill_sub_id, collector_id FROM collector_assignment
    QUALIFY row_number() OVER (PARTITION BY bill_sub_id ORDER BY assigned_at DESC, assignment_id DESC) = 1
), p AS (
    SELECT user_id, max(created_at) AS last_paid_at FROM repayment_history WHERE history_type NOT IN (1, 4) GROUP BY 1
)
SELECT a.collector_id, c.user_id, any_value(u.mobile_no) AS mobile_no, count(*) AS instalments,
       max(c.overdue_days) AS days_past_due,
       sum(c.principal + CASE WHEN c.late_fee > 0 THEN c.late_fee + 20000 ELSE 0 END
           - c.principal_paid - c.late_fee_paid) AS amount_due,
       any_value(p.last_paid_at) AS last_paid_at
FROM cur c LEFT JOIN a ON a.bill_sub_id = c.id LEFT JOIN user_account u ON u.id = c.user_id
     LEFT JOIN p ON p.user_id = c.user_id
WHERE c.finished_at IS NULL AND c.overdue_days > 0
GROUP BY a.collector_id, c.user_id
