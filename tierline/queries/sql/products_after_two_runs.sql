-- The dimension after a first run over the rows loaded before $1 and a second over all.
WITH first_events AS @silver_products($1), all_events AS (
    SELECT * FROM first_events
    UNION ALL
    SELECT * FROM @silver_products
    ANTI JOIN first_events USING (_driving_table, product_id, _source_file_modified_at)
)
SELECT * FROM @product_versions
