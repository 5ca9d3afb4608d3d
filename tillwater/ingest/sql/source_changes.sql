SELECT 'orders' AS table_name, updated_at FROM src_orders
UNION ALL SELECT 'payments', updated_at FROM src_payments
UNION ALL SELECT 'shipping', updated_at FROM src_shipping
UNION ALL SELECT 'inventory', updated_at FROM src_inventory
UNION ALL SELECT 'reviews', updated_at FROM src_reviews
