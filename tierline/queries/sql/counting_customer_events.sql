-- Of the events in the relation $1, the one that counts for each customer and time.
SELECT *
FROM $1
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY _driving_table LIKE '%credit_score' DESC, _driving_table LIKE '%classification' DESC)
