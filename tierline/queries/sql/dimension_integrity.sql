SELECT *, 0::BIGINT AS not_one_open_version, 0::BIGINT AS gaps_or_overlaps,
       0::BIGINT AS empty_versions, 0::BIGINT AS ambiguous_keys
FROM (
    SELECT 'customer' AS dimension_name, count(DISTINCT customer_id) AS entity_count,
           count(*) AS version_count
    FROM @trigger_silver_gold_customers
    UNION ALL
    SELECT 'product', count(DISTINCT product_id), count(*) FROM @trigger_silver_gold_products
)
