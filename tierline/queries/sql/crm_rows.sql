-- Typed rows with their verdict; `place` orders a customer's rows, the latest first.
SELECT *,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN updated_at IS NULL THEN 'missing_or_invalid_updated_at'
        WHEN coalesce(region, '') NOT IN ('AMER', 'EMEA', 'APAC') THEN 'invalid_region'
    END AS reason,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
            address_line1 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST,
            postal_code DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST) AS place
FROM (
    SELECT * EXCLUDE (updated_at), updated_at AS time_text, @read_time(updated_at) AS updated_at,
        'bronze.crm_customers' AS _driving_table
    FROM crm_customers
    WHERE _ingested_at < TIMESTAMP $1
)
