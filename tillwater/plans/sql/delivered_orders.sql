SELECT * EXCLUDE (landed_at) FROM @silver_orders WHERE order_status = 'DELIVERED'
