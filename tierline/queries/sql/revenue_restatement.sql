SELECT order_source, order_month, count(a.amount) AS reported_orders,
    count(b.amount) AS current_orders, coalesce(sum(a.amount), 0) AS reported_revenue,
    coalesce(sum(b.amount), 0) AS current_revenue,
    count(*) FILTER (a.amount IS DISTINCT FROM b.amount) AS restated_orders
FROM (SELECT * FROM @sales('2025-07-01') WHERE order_date < DATE '2025-07-01') a
FULL JOIN (SELECT * FROM @sales WHERE order_date < DATE '2025-07-01') b
    USING (order_source, order_id, order_month)
GROUP BY ALL
