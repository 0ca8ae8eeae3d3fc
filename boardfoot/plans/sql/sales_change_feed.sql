WITH gone AS (
    SELECT * EXCLUDE (landed_at) FROM old_snapshot EXCEPT SELECT * EXCLUDE (landed_at) FROM new_snapshot
),
come AS (
    SELECT * EXCLUDE (landed_at) FROM new_snapshot EXCEPT SELECT * EXCLUDE (landed_at) FROM old_snapshot
)
SELECT *, if(order_line_id IN (SELECT order_line_id FROM come), 'update_preimage', 'delete') AS change_type
FROM gone
UNION ALL
SELECT *, if(order_line_id IN (SELECT order_line_id FROM gone), 'update_postimage', 'insert')
FROM come
