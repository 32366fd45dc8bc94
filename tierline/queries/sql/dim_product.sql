WITH all_events AS @silver_products($1), first_events AS (SELECT * FROM all_events)
SELECT * FROM @product_versions
