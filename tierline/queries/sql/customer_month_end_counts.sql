WITH months AS (
    SELECT last_day(make_date(2025, month_no, 1)) AS month_end,
        month_end + TIME '23:59:59.999999' AS instant
    FROM range(1, 13) t(month_no)
)
SELECT month_end, region, abc_class, count(*) AS customer_count,
    count(*) FILTER (credit_score BETWEEN 300 AND 850) AS scored_count,
    avg(credit_score) FILTER (credit_score BETWEEN 300 AND 850) AS mean_credit_score
FROM months
JOIN @customer_history_point_in_time
    ON start_at <= instant AND instant < coalesce(end_at, 'infinity')
GROUP BY ALL
