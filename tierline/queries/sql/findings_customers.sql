SELECT _driving_table, _severity, _finding_reason, customer_id, updated_at, _source_file
FROM @all_findings
WHERE _driving_table LIKE '%customer%'
