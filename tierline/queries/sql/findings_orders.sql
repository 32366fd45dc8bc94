SELECT _driving_table, _severity, _finding_reason, order_id, quantity, amount, status, _source_file
FROM @all_findings
WHERE _driving_table LIKE '%orders'
