SELECT order_id, order_status = 'RETURNED' AS returned
FROM @silver_orders
WHERE order_status IN ('DELIVERED', 'RETURNED')
  AND created_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
