-- Puts events together from `parts`, which has one row per event and feed that contributes to it.
SELECT customer_id, max(first_name) AS first_name, max(last_name) AS last_name,
    max(email) AS email, max(phone) AS phone, max(address_line1) AS address_line1,
    max(city) AS city, max(state_province) AS state_province, max(postal_code) AS postal_code,
    max(country) AS country, max(region) AS region, max(credit_score) AS credit_score,
    max(abc_class) AS abc_class, event_at AS updated_at, loaded_at AS _ingested_at,
    event_table AS _driving_table
FROM parts
GROUP BY customer_id, event_at, loaded_at, event_table
