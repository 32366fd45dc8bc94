SELECT warehouse_id, count(*) AS distinct_skus,
    sum(quantity_on_hand)::BIGINT AS total_quantity_on_hand
FROM @silver_inventory($1)
GROUP BY warehouse_id
