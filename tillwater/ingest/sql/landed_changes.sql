SELECT 'customers' AS table_name, customer_id AS id, updated_at, landed_at FROM bronze_customers
UNION ALL SELECT 'products', product_id, updated_at, landed_at FROM bronze_products
UNION ALL SELECT 'orders', order_id, updated_at, landed_at FROM bronze_orders
UNION ALL SELECT 'order_items', order_item_id, updated_at, landed_at FROM bronze_order_items
