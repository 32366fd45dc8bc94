-- Folds `all_events`, together with a seed for each product of `first_events`.
WITH placed AS (
    SELECT *, _source_file_modified_at AS placed_at FROM @counting_product_events(all_events)
    UNION ALL
    SELECT *, TIMESTAMP '1900-01-01' FROM @counting_product_events(first_events)
    QUALIFY _source_file_modified_at = min(_source_file_modified_at) OVER (PARTITION BY product_id)
        AND _source_file_modified_at > TIMESTAMP '1900-01-01'
), marked AS (
    SELECT *, lead(placed_at) OVER w AS end_at,
        CASE WHEN row_number() OVER w = 1
            OR reference_price IS DISTINCT FROM lag(reference_price) OVER w
            THEN placed_at END AS opens_at,
        reference_price IS DISTINCT FROM lead(reference_price) OVER w AS closes
    FROM placed
    WINDOW w AS (PARTITION BY product_id ORDER BY placed_at)
)
SELECT * EXCLUDE (_driving_table, placed_at, opens_at, closes),
    max(opens_at) OVER (PARTITION BY product_id ORDER BY placed_at) AS start_at
FROM marked
QUALIFY closes OR end_at IS NULL
