SELECT product_id, n.name, n.total_units_sold, n.total_revenue,
       CASE WHEN o.name IS NULL THEN 'added'
            WHEN n.name IS NULL THEN 'removed'
            WHEN n.name = o.name AND n.total_units_sold = o.total_units_sold
                 AND n.total_revenue = o.total_revenue THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       (coalesce(n.total_revenue, 0) - coalesce(o.total_revenue, 0))::DECIMAL(21, 2)
           AS revenue_delta
FROM (SELECT * FROM @product_sales_by_landing WHERE landed_before = DATE '2025-06-15') o
FULL JOIN @product_sales n USING (product_id)
