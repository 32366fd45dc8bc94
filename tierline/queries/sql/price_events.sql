SELECT product_id, price AS reference_price, _source_file_modified_at, _ingested_at
FROM (SELECT *, @read_number(reference_price) AS price FROM prodman_product_pricing)
WHERE product_id IS NOT NULL AND _ingested_at < TIMESTAMP $1
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, _source_file_modified_at ORDER BY _ingested_at, price DESC NULLS LAST)
