SELECT product_id, count(*) AS order_count, count(DISTINCT start_at) AS version_count,
    sum(amount) AS revenue, sum(quantity * reference_price) AS list_value,
    sum(amount) / sum(quantity * reference_price) AS realization,
    min(amount / (quantity * reference_price)) AS min_ratio,
    max(amount / (quantity * reference_price)) AS max_ratio
FROM @sales_with_product
WHERE isfinite(reference_price) AND reference_price > 0
GROUP BY product_id
