SELECT grouping(order_source, shipping_region, order_month)::INTEGER AS total_level,
    order_source, shipping_region, order_month, count(*) AS order_count,
    sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
    count(DISTINCT customer_id) AS customer_count
FROM @sales
GROUP BY CUBE (order_source, shipping_region, order_month)
HAVING count(*) > 0
