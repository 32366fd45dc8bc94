-- Each order once per dimension, with its id and its matched version there.
SELECT order_source, order_id, order_date, quantity,
    unnest(['customer', 'product']) AS dimension_name,
    unnest([customer_id, product_id]) AS natural_id,
    unnest([customer_start_at, product_start_at]) AS matched_start_at
FROM @fact_orders
