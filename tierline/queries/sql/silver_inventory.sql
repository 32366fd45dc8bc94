SELECT *
FROM @stock_reports($1)
QUALIFY 1 = row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY updated_at DESC NULLS LAST)
