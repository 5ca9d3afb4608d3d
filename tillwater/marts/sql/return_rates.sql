SELECT product_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'DELIVERED') AS delivered_orders,
       count(DISTINCT order_id) FILTER (order_status = 'RETURNED') AS returned_orders,
       count(DISTINCT order_id) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
       coalesce(sum(total_price) FILTER (order_status = 'RETURNED'), 0)::DECIMAL(20, 2)
           AS returned_revenue,
       returned_orders / nullif(delivered_orders + returned_orders, 0) AS return_rate
FROM @silver_order_items
JOIN @silver_orders USING (order_id)
JOIN @silver_products USING (product_id)
GROUP BY product_id
