SELECT *,
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN @read_integer(quantity) IS NULL THEN 'missing_or_invalid_quantity'
        WHEN @read_integer(quantity) < 1 THEN 'non_positive_quantity'
        WHEN @read_number(amount) IS NULL THEN 'missing_or_invalid_amount'
        WHEN NOT @read_number(amount) > 0 THEN 'non_positive_amount'
    END AS _rejection_reason,
    CASE WHEN status NOT IN ('pending', 'completed', 'cancelled', 'refunded')
        THEN 'unknown_status' END AS _warning_reason
FROM @raw_orders
