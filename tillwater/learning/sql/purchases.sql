SELECT DISTINCT customer_id, product_id,
       o.created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AS before_cutoff
FROM @silver_orders o
JOIN @silver_order_items USING (order_id)
WHERE order_status <> 'CANCELLED'
