SELECT order_source, order_id, status, amount, _ingested_at,
    min(_ingested_at) OVER w AS first_seen_at, max(_ingested_at) OVER w AS last_seen_at
FROM @accepted_orders
WINDOW w AS (PARTITION BY order_source, order_id)
QUALIFY place = 1
