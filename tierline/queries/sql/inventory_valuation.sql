SELECT warehouse_id, category, count(*) AS sku_count, sum(quantity_on_hand)::BIGINT AS units,
    coalesce(sum(quantity_on_hand) FILTER (priced IS NOT TRUE), 0)::BIGINT AS unpriced_units,
    coalesce(sum(quantity_on_hand * reference_price) FILTER (priced), 0) AS stock_value
FROM @silver_inventory
LEFT JOIN (
    SELECT *, isfinite(reference_price) AND reference_price > 0 AS priced
    FROM @dim_product
    WHERE end_at IS NULL
) ON product_id = sku
GROUP BY ALL
