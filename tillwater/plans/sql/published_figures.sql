WITH runs AS (
    SELECT run_number, table_name
    FROM (VALUES (1), (2), (3)) numbers(run_number),
        (VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('product_performance'))
            names(table_name)
), landed AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, updated_at, landed_at,
           NULL::DECIMAL(20, 2) AS amount
    FROM bronze_customers
    UNION ALL SELECT 'products', product_id, updated_at, landed_at, price FROM bronze_products
    UNION ALL SELECT 'orders', order_id, updated_at, landed_at, total_amount FROM bronze_orders
    UNION ALL
    SELECT 'order_items', order_item_id, updated_at, landed_at, total_price FROM bronze_order_items
), seen AS (
    SELECT run_number, table_name, row_id, updated_at, amount
    FROM runs
    JOIN landed USING (table_name)
    WHERE run_number = 3 OR landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY run_number, table_name, row_id ORDER BY updated_at DESC, landed_at DESC
    ) = 1
    UNION ALL
    SELECT unnest([1, 2]), 'product_performance', product_id, NULL, total_revenue
    FROM @product_sales_by_landing
    WHERE landed_before = DATE '2025-06-01'
    UNION ALL SELECT 3, 'product_performance', product_id, NULL, total_revenue FROM @product_sales
)
SELECT run_number, table_name, count(row_id) AS row_count, max(updated_at) AS newest_change,
       sum(amount)::DECIMAL(30, 2) AS amount
FROM runs
LEFT JOIN seen USING (run_number, table_name)
GROUP BY run_number, table_name
