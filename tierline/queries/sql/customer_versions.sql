-- Folds `all_events`, together with a seed for each customer of `first_events`.
WITH placed AS (
    SELECT *, updated_at AS placed_at FROM @counting_customer_events(all_events)
    UNION ALL
    SELECT *, TIMESTAMP '1900-01-01' FROM @counting_customer_events(first_events)
    QUALIFY updated_at = min(updated_at) OVER (PARTITION BY customer_id)
        AND updated_at > TIMESTAMP '1900-01-01'
), states AS (
    SELECT *, to_json([address_line1, city, state_province, postal_code, country, region,
        credit_score::VARCHAR, abc_class])::VARCHAR AS state
    FROM placed
), marked AS (
    SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN placed_at END AS opens_at,
        state IS DISTINCT FROM lead(state) OVER w AS closes, lead(placed_at) OVER w AS end_at
    FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY placed_at)
)
SELECT * EXCLUDE (_driving_table, placed_at, state, opens_at, closes),
    max(opens_at) OVER (PARTITION BY customer_id ORDER BY placed_at) AS start_at
FROM marked
QUALIFY closes
