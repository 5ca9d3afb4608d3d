SELECT product_id, sum(quantity)::BIGINT AS total_units_sold,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM @delivered_items
GROUP BY product_id
