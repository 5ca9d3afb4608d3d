SELECT 'orders' AS name, count(*) AS row_count FROM @silver_orders
UNION ALL SELECT 'delivered_orders', count(*) FROM @delivered_orders
UNION ALL SELECT 'order_items', count(*) FROM @silver_order_items
UNION ALL SELECT 'products', count(*) FROM @silver_products
