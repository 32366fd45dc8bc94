-- Every finding of every feed, beside the raw values that rules look at.
SELECT 'bronze.' || order_source || '_orders' AS _driving_table,
    if(_rejection_reason IS NULL, 'warning', 'rejected') AS _severity,
    coalesce(_rejection_reason, _warning_reason) AS _finding_reason,
    order_id, quantity, amount, status, _source_file, _ingested_at
FROM @judged_orders
WHERE coalesce(_rejection_reason, _warning_reason) IS NOT NULL
UNION ALL BY NAME
SELECT _driving_table, 'rejected' AS _severity, reason AS _finding_reason,
    customer_id, time_text AS updated_at, region, _source_file, _ingested_at
FROM @customer_rows
WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT 'bronze.mdm_products' AS _driving_table, 'rejected' AS _severity,
    'missing_product_id' AS _finding_reason, product_name, _source_file, _ingested_at
FROM mdm_products
WHERE product_id IS NULL
UNION ALL BY NAME
SELECT 'bronze.prodman_product_pricing' AS _driving_table, 'rejected' AS _severity,
    'missing_product_id' AS _finding_reason, reference_price, _source_file, _ingested_at
FROM prodman_product_pricing
WHERE product_id IS NULL
UNION ALL BY NAME
SELECT 'bronze.wms_inventory' AS _driving_table, 'rejected' AS _severity,
    reason AS _finding_reason, sku, warehouse_id, quantity_on_hand, _source_file, _ingested_at
FROM @judged_stock_reports
WHERE reason IS NOT NULL
