SELECT customer_id, country, region, credit_score, abc_class, count(order_id) AS order_count,
    count(*) FILTER (order_source = 'webshop') AS webshop_orders,
    count(*) FILTER (status = 'refunded') AS refunded_orders,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(amount) FILTER (status = 'completed' AND isfinite(amount)), 0) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM @current_customers
LEFT JOIN @silver_sales_orders USING (customer_id)
GROUP BY ALL
