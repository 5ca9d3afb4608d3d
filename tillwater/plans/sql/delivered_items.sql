SELECT * EXCLUDE (landed_at)
FROM @silver_order_items
WHERE order_id IN (SELECT order_id FROM @delivered_orders)
