SELECT 'customer' AS dimension_name, customer_id AS natural_id, start_at FROM @dim_customer
UNION ALL
SELECT 'product', product_id, start_at FROM @dim_product
