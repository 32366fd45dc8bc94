SELECT order_source, order_date, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(amount) AS revenue
FROM @sales
WHERE order_date IS NOT NULL
GROUP BY order_source, order_date
