SELECT order_source,
    CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score // 50 * 50 END AS score_band,
    count(*) AS order_count, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    count(*) FILTER (status = 'pending') AS pending_orders,
    coalesce(sum(amount) FILTER (status = 'pending' AND isfinite(amount)), 0) AS pending_amount
FROM @silver_sales_orders o
ASOF LEFT JOIN @stream_dedup_score_events s
    ON o.customer_id = s.customer_id AND o.order_date::TIMESTAMP >= s.updated_at
GROUP BY ALL
