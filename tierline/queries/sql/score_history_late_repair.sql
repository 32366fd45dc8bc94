SELECT customer_id, start_at, coalesce(b.credit_score, a.credit_score) AS credit_score,
    a.end_at AS old_end_at, b.end_at AS new_end_at,
    CASE WHEN a.start_at IS NULL THEN 'inserted'
        WHEN b.start_at IS NULL THEN 'deleted'
        WHEN a.end_at IS DISTINCT FROM b.end_at THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM @score_versions('2025-07-01') a
FULL JOIN @score_versions b USING (customer_id, start_at)
