SELECT order_item_id, order_id, product_id, quantity AS units, total_price AS revenue
FROM @silver_order_items
