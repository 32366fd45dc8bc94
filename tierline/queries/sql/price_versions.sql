SELECT product_id, _source_file_modified_at AS start_at, reference_price
FROM @price_events($1)
WINDOW w AS (PARTITION BY product_id ORDER BY _source_file_modified_at)
QUALIFY row_number() OVER w = 1 OR reference_price IS DISTINCT FROM lag(reference_price) OVER w
