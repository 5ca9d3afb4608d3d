SELECT table_name, (rows_due > 0)::BIGINT AS batches, rows_due AS rows_landed, last_run
FROM @due_changes
LEFT JOIN @advanced_cursors USING (table_name)
