WITH current_orders AS @silver_sales_orders($1)
SELECT * FROM @linked_orders
