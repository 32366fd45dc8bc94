SELECT order_source, order_id, customer_id, product_id,
    if(customer_start_at IS NULL, 'UNKNOWN', customer_id) AS member_customer_id,
    if(product_start_at IS NULL, 'UNKNOWN', product_id) AS member_product_id, amount
FROM @fact_orders
