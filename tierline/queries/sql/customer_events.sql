SELECT *
FROM @customer_rows($1)
WHERE reason IS NULL
QUALIFY place = min(place) OVER (PARTITION BY _driving_table, customer_id, updated_at)
