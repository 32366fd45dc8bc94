-- Typed accepted rows; `place` is 1 for the row of an order that wins.
SELECT *, row_number() OVER (
    PARTITION BY order_source, order_id
    ORDER BY _source_file_modified_at DESC, _ingested_at,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
        quantity DESC, amount DESC, status DESC NULLS LAST, shipping_region DESC NULLS LAST,
        _source_file DESC) AS place
FROM (
    SELECT order_source, order_id, customer_id, product_id, @read_date(order_date) AS order_date,
        @read_integer(quantity) AS quantity, @read_number(amount) AS amount, status,
        shipping_region, _source_file, _source_file_modified_at, _ingested_at
    FROM @judged_orders
    WHERE _rejection_reason IS NULL AND _ingested_at < TIMESTAMP $1
)
