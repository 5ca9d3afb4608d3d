SELECT DISTINCT order_id, product_id FROM @silver_order_items
