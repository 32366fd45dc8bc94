SELECT order_source, order_id, dimension_name, natural_id, order_date, matched_start_at,
    max(start_at) AS day_end_start_at, count(*) AS later_versions
FROM @order_links
JOIN @version_starts USING (dimension_name, natural_id)
WHERE start_at::DATE = order_date AND start_at > order_date::TIMESTAMP
GROUP BY ALL
