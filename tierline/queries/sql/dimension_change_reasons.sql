SELECT customer_id, start_at AS changed_at, column_name, lag(new_value) OVER w AS old_value,
    new_value
FROM (
    SELECT customer_id, start_at,
        unnest(['address_line1', 'city', 'state_province', 'postal_code', 'country', 'region',
            'credit_score', 'abc_class']) AS column_name,
        unnest([address_line1, city, state_province, postal_code, country, region,
            credit_score::VARCHAR, abc_class]) AS new_value
    FROM @dim_customer
)
WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY start_at)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
