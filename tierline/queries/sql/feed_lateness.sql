WITH arrivals (feed, id, site, sequence, loaded_at) AS (
    SELECT 'sap_orders', order_id, '', _source_file_modified_at, _ingested_at FROM sap_orders
    UNION ALL SELECT 'webshop_orders', order_id, '', _source_file_modified_at, _ingested_at
        FROM webshop_orders
    UNION ALL SELECT 'mdm_products', product_id, '', _source_file_modified_at, _ingested_at
        FROM mdm_products
    UNION ALL SELECT 'prodman_product_pricing', product_id, '', _source_file_modified_at,
        _ingested_at FROM prodman_product_pricing
    UNION ALL SELECT 'wms_inventory', sku, warehouse_id, @read_time(updated_at), _ingested_at
        FROM wms_inventory
    UNION ALL SELECT replace(_driving_table, 'bronze.', ''), customer_id, '', updated_at,
        _ingested_at FROM @customer_rows
), judged AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(sequence)) / 3.6e9 AS delay,
        EXISTS (
            SELECT * FROM arrivals b
            WHERE b.feed = a.feed AND b.id = a.id AND b.site = a.site
                AND b.loaded_at < a.loaded_at AND b.sequence > a.sequence
        ) AS overtaken
    FROM arrivals a
    WHERE id IS NOT NULL AND site IS NOT NULL AND sequence IS NOT NULL
)
SELECT feed, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
    count(*) FILTER (overtaken) AS out_of_order_rows, avg(delay) AS mean_delay_hours,
    max(delay) AS max_delay_hours
FROM judged
GROUP BY ALL
