WITH parts AS (
    SELECT * FROM @customer_event_candidates
    WHERE _ingested_at::DATE <= loaded_at::DATE
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, event_table, event_at, _driving_table)
)
SELECT *, _ingested_at::DATE AS run_date FROM @assembled_customer_events
