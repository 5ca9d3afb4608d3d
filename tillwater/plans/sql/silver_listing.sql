SELECT 'customers' AS table_name, customer_id AS row_id, updated_at, landed_at, city AS shown_value
FROM @silver_customers
UNION ALL SELECT 'products', product_id, updated_at, landed_at, name FROM @silver_products
UNION ALL SELECT 'orders', order_id, updated_at, landed_at, order_status FROM @silver_orders
UNION ALL
SELECT 'order_items', order_item_id, updated_at, landed_at, quantity::VARCHAR
FROM @silver_order_items
