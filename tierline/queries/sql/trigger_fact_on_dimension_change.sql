SELECT o.* EXCLUDE (_ingested_at, customer_start_at, product_start_at),
    c.start_at AS customer_start_at, p.start_at AS product_start_at,
    o.customer_start_at AS old_customer_start_at, o.product_start_at AS old_product_start_at,
    c.start_at IS DISTINCT FROM o.customer_start_at
        OR p.start_at IS DISTINCT FROM o.product_start_at AS relinked
FROM (WITH current_orders AS @silver_sales_orders SELECT * FROM @linked_orders('2025-07-01')) o
LEFT JOIN @trigger_silver_gold_customers c ON c.customer_id = o.customer_id
    AND c.start_at <= o.order_date AND o.order_date < coalesce(c.end_at, 'infinity')
LEFT JOIN @trigger_silver_gold_products p ON p.product_id = o.product_id
    AND p.start_at <= o.order_date AND o.order_date < coalesce(p.end_at, 'infinity')
