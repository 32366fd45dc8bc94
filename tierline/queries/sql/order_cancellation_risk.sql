SELECT order_source, order_id, order_date,
    CASE WHEN status IN ('cancelled', 'completed', 'refunded') THEN status = 'cancelled' END
        AS cancelled
FROM @silver_sales_orders
WHERE order_date >= DATE '2025-10-01'
