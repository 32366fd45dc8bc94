WITH versions AS @dim_customer
SELECT earlier.abc_class AS class_then, today.abc_class AS class_now, count(*) AS order_count,
    count(DISTINCT s.customer_id) AS customer_count, sum(amount) AS revenue
FROM @sales s
LEFT JOIN versions earlier ON earlier.customer_id = s.customer_id
    AND earlier.start_at <= order_date AND order_date < coalesce(earlier.end_at, 'infinity')
LEFT JOIN versions today ON today.customer_id = s.customer_id AND today.end_at IS NULL
GROUP BY ALL
