SELECT table_name, column_name, count(write_id) AS rows_checked,
       rows_checked - count(text) AS violations, violations = 0 AS passed
FROM @declared_inputs d
LEFT JOIN @statement_inputs USING (table_name, verb, column_name)
WHERE d.required AND verb IN ('INSERT', 'UPSERT')
GROUP BY table_name, column_name
