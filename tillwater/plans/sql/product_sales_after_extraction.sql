SELECT product_id, name, sum(quantity)::BIGINT AS total_units_sold,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM @silver_order_items
JOIN @orders_after_extraction USING (order_id)
JOIN @silver_products USING (product_id)
WHERE order_status = 'DELIVERED'
GROUP BY ALL
