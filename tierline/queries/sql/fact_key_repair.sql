WITH current_orders AS @silver_sales_orders,
stored AS @linked_orders('2025-07-01'),
repaired AS @linked_orders,
links AS (
    SELECT order_source, order_id, 'customer' AS dimension_name, stored.customer_id AS natural_id,
        stored.customer_start_at AS stored_start_at, repaired.customer_start_at AS correct_start_at
    FROM stored JOIN repaired USING (order_source, order_id)
    UNION ALL
    SELECT order_source, order_id, 'product', stored.product_id,
        stored.product_start_at, repaired.product_start_at
    FROM stored JOIN repaired USING (order_source, order_id)
)
SELECT *, if(stored_start_at IS NULL, 'was_unmatched', 'wrong_version') AS problem
FROM links
WHERE stored_start_at IS DISTINCT FROM correct_start_at
