SELECT 1 AS run_no, * EXCLUDE (_ingested_at) FROM @fact_orders('2025-07-01')
UNION ALL
SELECT 2, * EXCLUDE (_ingested_at) FROM @fact_orders
