WITH earliest (dimension_name, natural_id, event_at) AS (
    SELECT 'customer', customer_id, min(updated_at) FROM @customer_events GROUP BY customer_id
    UNION ALL
    SELECT 'product', product_id, min(_source_file_modified_at) FROM @silver_products
    GROUP BY product_id
)
SELECT dimension_name, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    count(matched_start_at) FILTER (order_date >= event_at) AS history_orders,
    count(matched_start_at) FILTER (order_date < event_at) AS seed_only_orders,
    count(*) - count(matched_start_at) AS unmatched_orders
FROM @order_links
LEFT JOIN earliest USING (dimension_name, natural_id)
GROUP BY ALL
