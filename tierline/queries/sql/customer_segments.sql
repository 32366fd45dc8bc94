SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
    count(*) AS order_count, sum(amount) AS revenue
FROM @sales
WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
GROUP BY customer_id
