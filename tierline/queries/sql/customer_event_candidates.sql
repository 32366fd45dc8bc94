-- Each event beside its own row and beside every row of its customer in the other feeds.
SELECT e._driving_table AS event_table, e.updated_at AS event_at, e._ingested_at AS loaded_at, r.*
FROM @customer_events($1) e
JOIN @customer_rows($1) r USING (customer_id)
WHERE r._driving_table != e._driving_table OR r.place = e.place
