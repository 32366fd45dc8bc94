SELECT * EXCLUDE (end_at, updated_at, _ingested_at),
    count(*) OVER (PARTITION BY customer_id) AS version_count
FROM @dim_customer
QUALIFY end_at IS NULL
