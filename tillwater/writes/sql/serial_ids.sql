WITH last_ids (table_name, last_id) AS (
    SELECT 'orders', max(order_id) FROM src_orders
    UNION ALL SELECT 'order_items', max(order_item_id) FROM bronze_order_items
    UNION ALL SELECT 'payments', max(payment_id) FROM src_payments
    UNION ALL SELECT 'shipping', max(shipping_id) FROM src_shipping
), numbered AS (
    SELECT write_id, txn_id, table_name,
           coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY write_id)
               AS new_id
    FROM @checkout_statements
    JOIN last_ids USING (table_name)
)
SELECT *, if(table_name = 'orders', new_id,
             min(new_id) FILTER (table_name = 'orders') OVER (PARTITION BY txn_id)) AS order_id
FROM numbered
