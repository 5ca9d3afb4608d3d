WITH deletes AS (
    SELECT DISTINCT write_id, table_name,
           CASE table_name WHEN 'orders' THEN order_id WHEN 'products' THEN product_id
                           WHEN 'customers' THEN customer_id ELSE category_id END AS target_id
    FROM write_requests
    WHERE verb = 'DELETE' AND table_name IN ('orders', 'products', 'customers', 'categories')
), known (table_name, target_id) AS (
    SELECT 'orders', order_id FROM src_orders
    UNION SELECT 'products', product_id FROM bronze_products
    UNION SELECT 'customers', customer_id FROM bronze_customers
    UNION SELECT 'categories', category_id FROM src_categories
), blockers (table_name, target_id) AS (
    SELECT 'orders', order_id FROM src_payments
    UNION ALL SELECT 'orders', order_id FROM src_shipping
    UNION ALL SELECT 'products', product_id FROM @silver_order_items
    UNION ALL SELECT 'products', product_id FROM src_reviews
    UNION ALL SELECT 'customers', customer_id FROM src_orders
    UNION ALL SELECT 'customers', customer_id FROM src_reviews
    UNION ALL SELECT 'categories', category_id FROM @silver_products
), blocked AS (
    SELECT table_name, target_id, count(b.target_id) AS blocking
    FROM known
    LEFT JOIN blockers b USING (table_name, target_id)
    GROUP BY ALL
)
SELECT write_id, table_name, target_id,
       CASE WHEN blocking > 0 THEN 'blocked' WHEN blocking = 0 THEN 'allowed' ELSE 'unknown' END
           AS outcome,
       coalesce(blocking, 0) AS blocking_rows
FROM deletes
LEFT JOIN blocked USING (table_name, target_id)
