SELECT *, count(*) AS key_rows,
       (sum(key_rows) OVER (PARTITION BY key_name, landed_month))::BIGINT AS month_rows
FROM (
    SELECT 'product_id', date_trunc('month', timezone('UTC', landed_at))::DATE, product_id
    FROM bronze_order_items
    UNION ALL
    SELECT 'customer_id', date_trunc('month', timezone('UTC', landed_at))::DATE, customer_id
    FROM bronze_orders
) traffic (key_name, landed_month, key_value)
GROUP BY key_name, landed_month, key_value
