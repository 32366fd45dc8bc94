SELECT shipping_region, order_month, sales_rank, product_id, product_name, category, units, revenue
FROM (
    SELECT shipping_region, order_month, product_id, sum(quantity)::BIGINT AS units,
        sum(amount) AS revenue,
        row_number() OVER (
            PARTITION BY shipping_region, order_month ORDER BY sum(quantity) DESC, product_id
        )::INTEGER AS sales_rank
    FROM @sales
    WHERE shipping_region IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY shipping_region, order_month, product_id
)
LEFT JOIN (SELECT * FROM @dim_product WHERE end_at IS NULL) USING (product_id)
WHERE sales_rank <= 10
