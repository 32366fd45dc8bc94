SELECT *,
    CASE WHEN last_accepted_at >= last_rejected_at THEN 'resolved'
        WHEN last_accepted_at IS NOT NULL THEN 'stale'
        ELSE 'missing'
    END AS outcome
FROM (
    SELECT order_source, order_id, count(_rejection_reason) AS rejected_rows,
        max(_source_file_modified_at) FILTER (_rejection_reason IS NOT NULL) AS last_rejected_at,
        max(_source_file_modified_at) FILTER (_rejection_reason IS NULL) AS last_accepted_at
    FROM @judged_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_source, order_id
)
WHERE rejected_rows > 0
