SELECT _driving_table, _finding_reason,
    CASE WHEN _finding_reason LIKE '%quantity' THEN coalesce(quantity, quantity_on_hand)
        WHEN _finding_reason LIKE '%amount' THEN amount
        WHEN _finding_reason LIKE '%status' THEN status
        WHEN _finding_reason LIKE '%updated_at' THEN updated_at
        WHEN _finding_reason LIKE '%region' THEN region
    END AS bad_value,
    count(*) AS finding_count, count(DISTINCT _source_file) AS file_count,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM @all_findings
GROUP BY ALL
