SELECT dimension_name, natural_id,
    CASE WHEN natural_id IS NULL THEN 'null_id'
        WHEN known IS NULL THEN 'unknown_id'
        WHEN order_date IS NULL THEN 'null_date'
        ELSE 'before_first_version'
    END AS cause,
    count(*) AS order_count, sum(quantity)::BIGINT AS units,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM @order_links
LEFT JOIN (SELECT DISTINCT dimension_name, natural_id, true AS known FROM @version_starts)
    USING (dimension_name, natural_id)
WHERE matched_start_at IS NULL
GROUP BY ALL
