SELECT 1 AS run_no, * FROM @fact_inventory_snapshot('2025-07-01')
UNION ALL
SELECT 2, * FROM @fact_inventory_snapshot('2025-10-01')
UNION ALL
SELECT 3, * FROM @fact_inventory_snapshot
