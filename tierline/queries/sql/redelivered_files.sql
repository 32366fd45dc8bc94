SELECT file_path, first_value(file_path) OVER w AS original_path, len(texts) AS line_count
FROM landing_files
JOIN (SELECT file_id, list(line_text ORDER BY line_text) AS texts FROM landing_lines GROUP BY file_id)
    USING (file_id)
WINDOW w AS (PARTITION BY regexp_extract(file_path, '^.*/'), texts ORDER BY arrived_at, file_path)
QUALIFY row_number() OVER w > 1
