WITH parts AS (
    SELECT * FROM @customer_event_candidates($1)
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, event_table, event_at, _driving_table)
)
SELECT * FROM @assembled_customer_events
