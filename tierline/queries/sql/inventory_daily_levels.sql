WITH spans AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY sku, warehouse_id ORDER BY updated_at) AS next_at
    FROM @stock_reports
    WHERE updated_at IS NOT NULL
)
SELECT warehouse_id, stock_date, count(*) AS distinct_skus,
    count(*) FILTER (quantity_on_hand = 0) AS empty_skus,
    sum(quantity_on_hand)::BIGINT AS total_quantity_on_hand
FROM (SELECT DATE '2025-01-01' + day_no::INTEGER AS stock_date FROM range(365) t(day_no))
JOIN spans ON updated_at::DATE <= stock_date AND stock_date < coalesce(next_at::DATE, 'infinity')
GROUP BY ALL
