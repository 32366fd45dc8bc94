SELECT *, lead(start_at) OVER (PARTITION BY customer_id ORDER BY start_at) AS end_at
FROM (
    SELECT customer_id, updated_at AS start_at, credit_score
    FROM @stream_dedup_score_events($1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1 OR credit_score IS DISTINCT FROM lag(credit_score) OVER w
)
