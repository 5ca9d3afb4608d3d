SELECT DISTINCT table_name, landed_at,
       table_name || strftime(timezone('UTC', landed_at), '_%Y%m%d_%H%M%S') AS batch_label
FROM @landed_changes
