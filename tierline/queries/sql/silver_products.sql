WITH master AS @master_events($1), prices AS @price_events($1)
SELECT product_id, product_name, category, subcategory, reference_price,
    master._source_file_modified_at, master._ingested_at, 'bronze.mdm_products' AS _driving_table
FROM master
LEFT JOIN (
    SELECT * FROM prices
    QUALIFY _source_file_modified_at = max(_source_file_modified_at) OVER (PARTITION BY product_id)
) USING (product_id)
UNION ALL
SELECT product_id, product_name, category, subcategory, reference_price,
    prices._source_file_modified_at, prices._ingested_at, 'bronze.prodman_product_pricing'
FROM prices
LEFT JOIN (
    SELECT * FROM master
    QUALIFY _source_file_modified_at = max(_source_file_modified_at) OVER (PARTITION BY product_id)
) USING (product_id)
