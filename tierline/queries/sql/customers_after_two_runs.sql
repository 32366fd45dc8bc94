-- The dimension after a first run over the rows loaded before $1 and a second over all.
WITH first_events AS @silver_customers($1), all_events AS (
    SELECT * FROM first_events
    UNION ALL
    SELECT * FROM @silver_customers
    ANTI JOIN first_events USING (_driving_table, customer_id, updated_at)
)
SELECT * FROM @customer_versions
