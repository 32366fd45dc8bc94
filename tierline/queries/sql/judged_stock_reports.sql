SELECT *,
    CASE WHEN sku IS NULL THEN 'missing_sku'
        WHEN warehouse_id IS NULL THEN 'missing_warehouse_id'
        WHEN @read_integer(quantity_on_hand) IS NULL THEN 'missing_or_invalid_quantity'
        WHEN @read_integer(quantity_on_hand) < 0 THEN 'negative_quantity'
    END AS reason
FROM wms_inventory
