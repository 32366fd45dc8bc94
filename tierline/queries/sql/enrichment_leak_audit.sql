SELECT e._driving_table, enriching_table, count(*) AS event_count,
    count(*) - count(r.place) AS missing_count, count(r.reason) AS rejected_count,
    count(*) FILTER (r.updated_at > e.updated_at) AS future_count
FROM (
    SELECT *, unnest(['bronze.crm_customers', 'bronze.finance_customer_credit_score',
        'bronze.finance_customer_abc_classification']) AS enriching_table
    FROM @customer_events
) e
LEFT JOIN @customer_rows r
    ON r.customer_id = e.customer_id AND r._driving_table = enriching_table AND r.place = 1
WHERE enriching_table != e._driving_table
GROUP BY ALL
