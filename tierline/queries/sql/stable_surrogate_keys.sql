SELECT product_id, start_at, coalesce(b.reference_price, a.reference_price) AS reference_price,
    CASE WHEN a.start_at IS NULL THEN 'second' WHEN b.start_at IS NULL THEN 'first' ELSE 'both' END
        AS present_in
FROM @price_versions('2025-07-01') a
FULL JOIN @price_versions b USING (product_id, start_at)
