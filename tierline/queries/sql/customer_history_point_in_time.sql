WITH changes AS @customer_events, states AS (
    SELECT t.customer_id, c.address_line1, c.city, c.state_province, c.postal_code, c.country,
        c.region, s.credit_score, a.abc_class, t.updated_at AS start_at
    FROM (SELECT DISTINCT customer_id, updated_at FROM changes) t
    ASOF LEFT JOIN (SELECT * FROM changes WHERE _driving_table = 'bronze.crm_customers') c
        ON t.customer_id = c.customer_id AND t.updated_at >= c.updated_at
    ASOF LEFT JOIN (SELECT * FROM changes WHERE _driving_table LIKE '%credit_score') s
        ON t.customer_id = s.customer_id AND t.updated_at >= s.updated_at
    ASOF LEFT JOIN (SELECT * FROM changes WHERE _driving_table LIKE '%classification') a
        ON t.customer_id = a.customer_id AND t.updated_at >= a.updated_at
), starts AS (
    SELECT * EXCLUDE (state)
    FROM (
        SELECT *, to_json([address_line1, city, state_province, postal_code, country, region,
            credit_score::VARCHAR, abc_class])::VARCHAR AS state
        FROM states
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY start_at)
)
SELECT *, lead(start_at) OVER (PARTITION BY customer_id ORDER BY start_at) AS end_at FROM starts
