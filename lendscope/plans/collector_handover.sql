-- Instalments whose debt collector differs between 24 June and 1 July 2024.
WITH cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), moments AS (
    SELECT unnest([TIMESTAMPTZ '2024-06-24 00:00:00+00', TIMESTAMPTZ '2024-07-01 00:00:00+00']) AS t
), held AS (
    SELECT m.t, c.id, arg_max(struct_pack(c := a.collector_id), (a.assigned_at, a.assignment_id)).c AS collector_id
    FROM moments m JOIN cur c ON c.due_at < m.t AND (c.finished_at IS NULL OR c.finished_at >= m.t)
    JOIN collector_assignment a ON a.bill_sub_id = c.id AND a.assigned_at < m.t
    GROUP BY m.t, c.id
), both_moments AS (
    SELECT id, any_value(collector_id) FILTER (WHERE t < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS old_id,
           any_value(collector_id) FILTER (WHERE t = TIMESTAMPTZ '2024-07-01 00:00:00+00') AS new_id
    FROM held GROUP BY id
)
SELECT b.id AS bill_sub_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NOT NULL THEN 'moved'
            WHEN c.finished_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'settled' ELSE 'withdrawn' END AS change,
       old_id AS old_collector_id, new_id AS new_collector_id
FROM both_moments b JOIN cur c ON c.id = b.id WHERE old_id IS DISTINCT FROM new_id
