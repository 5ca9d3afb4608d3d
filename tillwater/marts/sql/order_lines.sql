SELECT order_item_id, order_id, timezone('UTC', o.created_at)::DATE AS order_date, order_status,
       customer_id, country, product_id, p.name AS product_name, c.name AS category_name,
       quantity, total_price
FROM @silver_order_items
JOIN @silver_orders o USING (order_id)
JOIN @silver_products p USING (product_id)
LEFT JOIN @silver_customers USING (customer_id)
LEFT JOIN src_categories c USING (category_id)
