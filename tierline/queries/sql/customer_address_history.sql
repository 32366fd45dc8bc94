WITH states AS (
    SELECT *,
        to_json([address_line1, city, state_province, postal_code, country, region])::VARCHAR AS state
    FROM @customer_events
    WHERE _driving_table = 'bronze.crm_customers'
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER w AS moved, lead(updated_at) OVER w AS end_at
    FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY customer_id ORDER BY updated_at) AS moves
    FROM marked
)
SELECT customer_id, moves::INTEGER AS version_no, first_name, last_name, email, phone,
    address_line1, city, state_province, postal_code, country, region,
    min(updated_at) OVER w AS start_at, end_at, count(*) OVER w AS event_count
FROM numbered
WINDOW w AS (PARTITION BY customer_id, moves)
QUALIFY updated_at = max(updated_at) OVER w
