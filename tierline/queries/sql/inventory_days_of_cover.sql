SELECT product_id, coalesce(held, 0)::BIGINT AS units_on_hand,
    coalesce(sold, 0)::BIGINT AS units_sold, 28 * coalesce(held, 0) / sold AS days_of_cover
FROM (SELECT sku AS product_id, sum(quantity_on_hand) AS held FROM @silver_inventory GROUP BY sku)
FULL JOIN (
    SELECT product_id, sum(quantity) AS sold
    FROM @silver_sales_orders
    WHERE status = 'completed' AND product_id IS NOT NULL
        AND order_date BETWEEN DATE '2025-12-04' AND DATE '2025-12-31'
    GROUP BY product_id
) USING (product_id)
