SELECT order_month, category, subcategory, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(amount) AS revenue,
    sum(amount) / sum(sum(amount)) OVER (PARTITION BY order_month) AS month_share
FROM @sales_with_product
WHERE order_date IS NOT NULL
GROUP BY order_month, category, subcategory
