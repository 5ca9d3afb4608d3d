SELECT order_id, if(o.order_id IS NULL, 'insert', 'update') AS change_type,
       o.order_status AS old_status, n.order_status AS new_status,
       o.total_amount AS old_total, n.total_amount AS new_total, n.updated_at
FROM @silver_orders n
LEFT JOIN (
    SELECT *
    FROM bronze_orders
    WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landed_at DESC) = 1
) o USING (order_id)
WHERE o.order_id IS NULL
   OR o.customer_id <> n.customer_id OR o.order_status <> n.order_status
   OR o.total_amount <> n.total_amount OR o.discount_amount <> n.discount_amount
   OR o.tax_amount <> n.tax_amount OR o.shipping_address <> n.shipping_address
   OR o.created_at <> n.created_at
