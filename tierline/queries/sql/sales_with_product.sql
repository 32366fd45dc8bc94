SELECT s.*, category, subcategory, reference_price, start_at
FROM @sales s
LEFT JOIN @dim_product p ON p.product_id = s.product_id
    AND start_at <= order_date AND order_date < coalesce(end_at, 'infinity')
