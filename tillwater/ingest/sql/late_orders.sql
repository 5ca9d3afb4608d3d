SELECT *
FROM src_orders
ANTI JOIN bronze_orders USING (order_id, updated_at)
WHERE updated_at < (SELECT position FROM @cursors WHERE table_name = 'orders')
