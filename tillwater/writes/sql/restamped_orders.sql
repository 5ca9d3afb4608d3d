SELECT order_id, updated_at FROM @updated_orders WHERE updates_applied > 0
