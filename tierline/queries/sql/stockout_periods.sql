WITH reports AS (SELECT * FROM @stock_reports WHERE updated_at IS NOT NULL)
SELECT gap.sku, gap.warehouse_id, min(gap.updated_at) AS start_at, refill.updated_at AS end_at,
    count(*) AS report_count, refill.quantity_on_hand AS restocked_quantity
FROM (SELECT * FROM reports WHERE quantity_on_hand = 0) gap
ASOF LEFT JOIN (SELECT * FROM reports WHERE quantity_on_hand > 0) refill
    ON gap.sku = refill.sku AND gap.warehouse_id = refill.warehouse_id
    AND gap.updated_at < refill.updated_at
GROUP BY ALL
