-- Every value of every current row, as text.
SELECT 'customers' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM @silver_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM @silver_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'orders' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM @silver_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_items' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM @silver_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'payments' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM src_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shipping' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM src_shipping)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'inventory' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM src_inventory)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'reviews' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM src_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'categories' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM src_categories)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
