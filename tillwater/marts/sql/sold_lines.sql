-- The delivered items of known products.
SELECT order_id, customer_id, product_id, category_id, supplier_id, cost_price, quantity,
       total_price, date_trunc('month', timezone('UTC', o.created_at))::DATE AS order_month
FROM @silver_order_items
JOIN @delivered_orders o USING (order_id)
JOIN @silver_products USING (product_id)
