SELECT _driving_table, _severity, _finding_reason, product_name, reference_price, _source_file
FROM @all_findings
WHERE _driving_table LIKE '%product%'
