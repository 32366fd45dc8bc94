SELECT customer_id, updated_at, credit_score
FROM @score_rows($1)
WHERE reason IS NULL
QUALIFY place = min(place) OVER (PARTITION BY customer_id, updated_at)
