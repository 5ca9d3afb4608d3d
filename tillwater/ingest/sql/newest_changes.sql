SELECT table_name, newest AS max_updated_at FROM @due_changes
