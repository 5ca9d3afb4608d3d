SELECT * EXCLUDE (total),
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, total_revenue AS revenue, row_number() OVER ranking AS revenue_rank,
           (sum(total_revenue) OVER ranking)::DECIMAL(22, 2) AS cumulative_revenue,
           sum(total_revenue) OVER () AS total
    FROM @product_sales
    WHERE total_revenue > 0
    WINDOW ranking AS (ORDER BY total_revenue DESC, product_id)
)
