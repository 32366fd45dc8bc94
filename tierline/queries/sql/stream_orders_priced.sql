SELECT order_id, _source_file, o.product_id, order_date, quantity, amount,
    p._source_file_modified_at AS price_as_of, reference_price,
    quantity * reference_price AS list_amount
FROM @accepted_orders o
ASOF LEFT JOIN @price_events p
    ON o.product_id = p.product_id AND o.order_date::TIMESTAMP >= p._source_file_modified_at
WHERE order_source = 'webshop'
