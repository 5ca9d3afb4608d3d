SELECT table_name, row_id, landed_at, customer_id, if(erased, 'ERASED', text) AS personal_text,
       erased, count(*) AS copies
FROM (
    SELECT *, customer_id IN (
        SELECT customer_id FROM @silver_customers WHERE deleted_at IS NOT NULL) AS erased
    FROM (
        SELECT 'customers' AS table_name, customer_id AS row_id, landed_at, customer_id,
               email AS text
        FROM bronze_customers
        UNION ALL
        SELECT 'orders', order_id, landed_at, customer_id, shipping_address FROM bronze_orders
    )
)
GROUP BY ALL
