WITH declared AS (
    SELECT 'customers' AS table_name, column_name, column_type FROM (DESCRIBE bronze_customers)
    UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE bronze_products)
    UNION ALL SELECT 'orders', column_name, column_type FROM (DESCRIBE bronze_orders)
    UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE bronze_order_items)
)
SELECT table_name, column_name, count(c.table_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM declared
LEFT JOIN @stored_cells c USING (table_name, column_name)
WHERE column_name <> 'landed_at'
GROUP BY table_name, column_name
