WITH rules (table_name, column_name) AS (
    VALUES ('customers', 'customer_id'), ('customers', 'email'),
           ('products', 'product_id'), ('products', 'sku'),
           ('orders', 'order_id'), ('order_items', 'order_item_id'),
           ('payments', 'payment_id'), ('payments', 'transaction_reference'),
           ('shipping', 'shipping_id'), ('shipping', 'order_id'), ('shipping', 'tracking_number'),
           ('inventory', 'inventory_id'), ('inventory', 'product_id'),
           ('reviews', 'review_id'), ('categories', 'category_id'), ('categories', 'name')
)
SELECT table_name, column_name, coalesce(sum(holders), 0)::BIGINT AS rows_checked,
       rows_checked - count(holders) AS violations, violations = 0 AS passed,
       count(*) FILTER (holders > 1) AS repeated_values
FROM rules
LEFT JOIN (SELECT *, count(*) AS holders FROM @stored_cells WHERE value IS NOT NULL GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY table_name, column_name
