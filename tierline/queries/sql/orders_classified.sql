SELECT order_source, order_id, quantity, amount, status, _source_file,
    _rejection_reason, _warning_reason
FROM @judged_orders
