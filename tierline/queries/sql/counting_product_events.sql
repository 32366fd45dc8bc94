-- Of the events in the relation $1, the one that counts for each product and time.
SELECT *
FROM $1
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, _source_file_modified_at ORDER BY _driving_table LIKE '%pricing' DESC)
