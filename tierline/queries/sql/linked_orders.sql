-- The relation `current_orders` with its versions in dimensions built from rows loaded before $1.
SELECT o.* EXCLUDE (_source_file, _source_file_modified_at),
    c.start_at AS customer_start_at, p.start_at AS product_start_at
FROM current_orders o
LEFT JOIN @dim_customer($1) c ON c.customer_id = o.customer_id
    AND c.start_at <= o.order_date AND o.order_date < coalesce(c.end_at, 'infinity')
LEFT JOIN @dim_product($1) p ON p.product_id = o.product_id
    AND p.start_at <= o.order_date AND o.order_date < coalesce(p.end_at, 'infinity')
