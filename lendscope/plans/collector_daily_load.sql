-- Overdue instalments at the end of each day per debt collector who then had them.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), days AS (
    SELECT CAST(unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day
), o AS (
    SELECT d.day, c.id, c.principal FROM cur c JOIN days d
    ON timezone('UTC', c.due_at) < d.day + INTERVAL 1 DAY
       AND (c.finished_at IS NULL OR timezone('UTC', c.finished_at) >= d.day + INTERVAL 1 DAY)
), held AS (
    SELECT o.day, o.id, any_value(o.principal) AS principal,
           arg_max(struct_pack(c := a.collector_id), (a.assigned_at, a.assignment_id)).c AS collector_id
    FROM o LEFT JOIN collector_assignment a ON a.bill_sub_id = o.id AND timezone('UTC', a.assigned_at) < o.day + INTERVAL 1 DAY
    GROUP BY o.day, o.id
)
SELECT day, collector_id, count(*) AS instalments, sum(principal) AS principal FROM held GROUP BY day, collector_id
