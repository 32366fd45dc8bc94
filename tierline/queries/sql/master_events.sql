SELECT product_id, product_name, category, subcategory, _source_file_modified_at, _ingested_at
FROM mdm_products
WHERE product_id IS NOT NULL AND _ingested_at < TIMESTAMP $1
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, _source_file_modified_at
    ORDER BY _ingested_at, product_name DESC NULLS LAST, category DESC NULLS LAST,
        subcategory DESC NULLS LAST)
