SELECT table_name, position AS watermark_value, epoch_us(position) = 0 AS first_run, rows_due
FROM @due_changes
