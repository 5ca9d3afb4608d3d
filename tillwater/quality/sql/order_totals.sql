SELECT order_id, count(*) AS item_count, sum(total_price)::DECIMAL(20, 2) AS items_total
FROM @silver_order_items
GROUP BY order_id
