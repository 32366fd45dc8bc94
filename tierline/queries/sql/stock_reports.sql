-- One accepted report per sku, warehouse and time.
SELECT sku, warehouse_id, level AS quantity_on_hand, counted_at AS updated_at, _ingested_at
FROM (
    SELECT *, @read_integer(quantity_on_hand) AS level, @read_time(updated_at) AS counted_at
    FROM @judged_stock_reports
)
WHERE reason IS NULL AND _ingested_at < TIMESTAMP $1
QUALIFY 1 = row_number() OVER (
    PARTITION BY sku, warehouse_id, counted_at ORDER BY _ingested_at, level DESC)
