SELECT write_id, column_name, table_name, problem, text AS raw_value
FROM @statement_inputs
WHERE problem IS NOT NULL
