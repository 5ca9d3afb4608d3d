SELECT * FROM src_orders ORDER BY updated_at, order_id
