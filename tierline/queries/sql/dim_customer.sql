WITH all_events AS @silver_customers($1), first_events AS (SELECT * FROM all_events)
SELECT * FROM @customer_versions
