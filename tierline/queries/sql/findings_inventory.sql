SELECT _driving_table, _severity, _finding_reason, sku, warehouse_id, quantity_on_hand, _source_file
FROM @all_findings
WHERE _driving_table = 'bronze.wms_inventory'
