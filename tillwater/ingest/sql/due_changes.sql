SELECT table_name, position, max(updated_at) AS newest,
       count(*) FILTER (updated_at >= position) AS rows_due
FROM @cursors
LEFT JOIN @source_changes USING (table_name)
WHERE table_name IN ('orders', 'payments', 'shipping', 'inventory', 'reviews')
GROUP BY ALL
