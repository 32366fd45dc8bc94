SELECT order_source, _ingested_at::DATE AS load_date, count(*) AS row_count,
    count(_rejection_reason) AS rejected_rows,
    count(_warning_reason) FILTER (_rejection_reason IS NULL) AS warned_rows,
    count(_rejection_reason) / count(*) AS rejected_share
FROM @judged_orders
GROUP BY ALL
