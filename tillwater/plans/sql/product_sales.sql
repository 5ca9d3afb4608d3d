SELECT product_id, name, total_units_sold, total_revenue
FROM @product_totals
JOIN @silver_products USING (product_id)
ORDER BY total_revenue DESC, product_id
