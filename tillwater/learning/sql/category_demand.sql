SELECT category_id, timezone('UTC', i.created_at)::DATE AS day, sum(quantity)::BIGINT AS units
FROM @silver_order_items i
JOIN @silver_products USING (product_id)
GROUP BY ALL
