-- Typed rows with their verdict; `place` orders a customer's rows, the latest first.
SELECT *,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN updated_at IS NULL THEN 'missing_or_invalid_updated_at'
    END AS reason,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at, abc_class DESC NULLS LAST) AS place
FROM (
    SELECT * EXCLUDE (updated_at), updated_at AS time_text, @read_time(updated_at) AS updated_at,
        'bronze.finance_customer_abc_classification' AS _driving_table
    FROM finance_customer_abc_classification
    WHERE _ingested_at < TIMESTAMP $1
)
