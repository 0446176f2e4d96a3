-- Overdue instalments settled in June 2024 per day and the collector who then had them.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), r AS (
    SELECT c.*, (SELECT arg_max(struct_pack(c := a.collector_id), (a.assigned_at, a.assignment_id))
                 FROM collector_assignment a WHERE a.bill_sub_id = c.id AND a.assigned_at <= c.finished_at).c AS collector_id
    FROM cur c
    WHERE c.overdue_days > 0 AND c.finished_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
      AND c.finished_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, collector_id, count(*) AS bomber_num,
       CAST(sum(CAST((principal_paid + late_fee_paid + interest_paid) * 100 AS HUGEINT) // 1400000) AS BIGINT)
           AS bomber_repay_amount
FROM r GROUP BY 1, 2
