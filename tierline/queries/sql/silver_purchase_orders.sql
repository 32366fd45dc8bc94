SELECT run_no, c.* EXCLUDE (operation, captured_at)
FROM purchase_order_changes c, (VALUES (1), (2)) runs (run_no)
WHERE run_no = 2 OR captured_at < TIMESTAMP '2025-07-01'
QUALIFY change_no = max(change_no) OVER (PARTITION BY run_no, purchase_order_id)
    AND operation IS DISTINCT FROM 'delete'
