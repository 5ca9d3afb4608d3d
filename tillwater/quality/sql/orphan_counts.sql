WITH rules (table_name, column_name, parent_table) AS (
    VALUES ('categories', 'parent_id', 'categories'), ('products', 'category_id', 'categories'),
           ('inventory', 'product_id', 'products'), ('order_items', 'product_id', 'products'),
           ('reviews', 'product_id', 'products'), ('orders', 'customer_id', 'customers'),
           ('reviews', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
           ('payments', 'order_id', 'orders'), ('shipping', 'order_id', 'orders')
), parents (parent, id) AS (
    SELECT 'categories', category_id::VARCHAR FROM src_categories
    UNION SELECT 'products', product_id::VARCHAR FROM bronze_products
    UNION SELECT 'customers', customer_id::VARCHAR FROM bronze_customers
    UNION SELECT 'orders', order_id::VARCHAR FROM bronze_orders
)
SELECT table_name, column_name, parent_table, count(value) AS rows_checked,
       count(value) FILTER (id IS NULL) AS violations,
       count(DISTINCT value) FILTER (id IS NULL) AS missing_keys, violations = 0 AS passed
FROM rules
LEFT JOIN @stored_cells USING (table_name, column_name)
LEFT JOIN parents ON parent = parent_table AND id = value
GROUP BY table_name, column_name, parent_table
