SELECT supplier_id, count(DISTINCT product_id) AS products_sold,
       sum(total_price)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(total_price) FILTER (cost_price IS NOT NULL), 0)::DECIMAL(20, 2)
           AS costed_revenue,
       coalesce(sum(quantity * cost_price::DECIMAL(24, 2)), 0)::DECIMAL(30, 2) AS cost,
       (costed_revenue - cost)::DOUBLE / nullif(costed_revenue, 0) AS margin_rate
FROM @sold_lines
GROUP BY supplier_id
