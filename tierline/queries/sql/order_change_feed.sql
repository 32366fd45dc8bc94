SELECT order_source, order_id, if(a._ingested_at IS NULL, 'insert', 'update') AS change_type,
    a.customer_id AS old_customer_id, a.product_id AS old_product_id,
    a.order_date AS old_order_date, a.quantity AS old_quantity, a.amount AS old_amount,
    a.status AS old_status, a.shipping_region AS old_shipping_region,
    b.customer_id AS new_customer_id, b.product_id AS new_product_id,
    b.order_date AS new_order_date, b.quantity AS new_quantity, b.amount AS new_amount,
    b.status AS new_status, b.shipping_region AS new_shipping_region
FROM @silver_sales_orders b
LEFT JOIN @silver_sales_orders('2025-07-01') a USING (order_source, order_id)
WHERE row(a.customer_id, a.product_id, a.order_date, a.quantity, a.amount, a.status,
        a.shipping_region)
    IS DISTINCT FROM row(b.customer_id, b.product_id, b.order_date, b.quantity, b.amount, b.status,
        b.shipping_region)
