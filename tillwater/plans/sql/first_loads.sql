WITH history AS (
    SELECT table_name, count(*) AS size, min(updated_at) AS oldest
    FROM (
        SELECT 'customers' AS table_name, updated_at FROM @silver_customers
        UNION ALL SELECT 'products', updated_at FROM @silver_products
        UNION ALL SELECT 'orders', updated_at FROM @silver_orders
        UNION ALL SELECT 'order_items', updated_at FROM @silver_order_items
    )
    GROUP BY table_name
), loads AS (
    SELECT table_name, count(*) AS size, min(updated_at) AS oldest, max(updated_at) AS newest
    FROM (
        SELECT table_name, updated_at FROM @source_changes
        UNION ALL SELECT 'categories', updated_at FROM src_categories
        UNION ALL SELECT 'suppliers', updated_at FROM src_suppliers
    )
    ANTI JOIN history USING (table_name)
    GROUP BY table_name
)
SELECT table_name,
       CASE WHEN history.size > 0 THEN 'kept' WHEN loads.size > 0 THEN 'loaded' ELSE 'empty' END
           AS status,
       coalesce(loads.size, 0) AS rows_landed,
       watermark_value AS old_cursor,
       coalesce(newest, watermark_value) AS new_cursor,
       coalesce(history.size, loads.size, 0) AS silver_rows,
       coalesce(history.oldest, loads.oldest) AS oldest_change
FROM (
    SELECT unnest([
        'customers', 'products', 'orders', 'order_items', 'payments', 'shipping', 'inventory',
        'reviews', 'categories', 'suppliers'
    ]) AS table_name
)
LEFT JOIN history USING (table_name)
LEFT JOIN loads USING (table_name)
LEFT JOIN etl_watermarks USING (table_name)
